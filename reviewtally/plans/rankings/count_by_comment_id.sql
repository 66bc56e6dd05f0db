SELECT day_no AS batch_id, coalesce(CAST(comment_id AS VARCHAR), 'null') AS comment_key, count(*) AS n
FROM dated_reviews
GROUP BY ALL
