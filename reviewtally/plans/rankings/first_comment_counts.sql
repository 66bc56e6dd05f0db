WITH counts AS (
    SELECT day_no AS batch_id, coalesce(CAST(comment_id AS VARCHAR), 'null') AS comment_key, count(*) AS n
    FROM dated_reviews
    GROUP BY ALL
)
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY comment_key) AS pos,
       comment_key, n, count(*) OVER (PARTITION BY batch_id) AS n_keys
FROM counts
QUALIFY pos <= 10
