SELECT day_no AS batch_id, brand, count(*) AS n FROM dated_reviews WHERE brand IS NOT NULL GROUP BY ALL
