SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, reference_name NULLS LAST) AS pos,
       '(' || coalesce(reference_name, 'null') || ',' || n || ')' AS rank_line
FROM (SELECT day_no AS batch_id, reference_name, count(*) AS n FROM dated_reviews GROUP BY ALL)
