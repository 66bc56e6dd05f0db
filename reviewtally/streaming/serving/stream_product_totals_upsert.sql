SELECT reference_name, CAST(sum(n) AS BIGINT) AS total_n, count(*) AS n_batches, max(batch_id) AS last_batch_id,
       max(n) AS peak_n, first(batch_id ORDER BY n DESC, batch_id) AS peak_batch_id
FROM (SELECT batch_id, reference_name, count(*) AS n FROM feed_documents WHERE reference_name IS NOT NULL GROUP BY ALL)
GROUP BY ALL
