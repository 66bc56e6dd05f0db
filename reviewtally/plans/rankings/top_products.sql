SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, reference_name NULLS LAST) AS pos,
       reference_name, n
FROM (SELECT hour_no AS batch_id, reference_name, count(*) AS n FROM dated_reviews GROUP BY ALL)
QUALIFY pos <= 3
