SELECT reference_name, as_of_batch_id, count(*) AS n, sum(pow(0.5, (as_of_batch_id - batch_id) / 10)) AS heat
FROM (SELECT *, max(batch_id) OVER () AS as_of_batch_id FROM feed_documents WHERE reference_name IS NOT NULL)
GROUP BY ALL
