WITH boards AS (
    SELECT batch_id, reference_name, dense_rank() OVER (ORDER BY batch_id) AS step,
           row_number() OVER (PARTITION BY batch_id ORDER BY count(*) DESC, reference_name) AS pos
    FROM feed_documents
    WHERE reference_name IS NOT NULL
    GROUP BY batch_id, reference_name
    QUALIFY pos <= 3
)
SELECT batch_id, reference_name, old_pos, new_pos,
       CASE WHEN old_pos IS NULL THEN 'entered' WHEN new_pos IS NULL THEN 'left'
            WHEN new_pos < old_pos THEN 'up' ELSE 'down' END AS movement
FROM (SELECT step + 1 AS step, reference_name, pos AS old_pos FROM boards)
FULL JOIN (SELECT step, reference_name, pos AS new_pos FROM boards) USING (step, reference_name)
JOIN (SELECT DISTINCT step, batch_id FROM boards) USING (step)
WHERE old_pos IS DISTINCT FROM new_pos
