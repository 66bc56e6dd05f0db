SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, brand) AS pos, brand, n
FROM (SELECT day_no AS batch_id, brand, count(*) AS n FROM dated_reviews WHERE brand IS NOT NULL GROUP BY ALL)
