SELECT review_day, reference_name,
       count(*) FILTER (crawled_at IS NULL OR crawled_at < TIMESTAMP '2024-06-24') AS n_before, count(*) AS n
FROM dated_reviews
GROUP BY ALL
