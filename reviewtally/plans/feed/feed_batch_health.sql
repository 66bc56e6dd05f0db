WITH stamped AS (
    SELECT batch_id, is_document, CASE WHEN time_stamp <= batch_id THEN time_stamp END AS stamp,
           max(stamp) OVER (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
    FROM feed_documents
)
SELECT batch_id, count(*) AS n_lines, count(*) FILTER (NOT is_document) AS n_malformed,
       coalesce(batch_id - lag(batch_id) OVER (ORDER BY batch_id) - 1, 0) AS idle_before,
       count(stamp) AS n_stamped, min(stamp) AS oldest_stamp, max(stamp) AS newest_stamp,
       count(*) FILTER (stamp < horizon) AS n_out_of_order
FROM stamped
GROUP BY batch_id
