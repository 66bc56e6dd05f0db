SELECT day_no AS batch_id, reference_name, count(*) AS n FROM dated_reviews GROUP BY ALL
