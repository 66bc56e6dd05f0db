SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, reference_name NULLS LAST) AS pos,
       reference_name, n, '(' || coalesce(reference_name, 'null') || ',' || n || ')' AS rank_line
FROM (
    SELECT batch_id, reference_name, count(*) AS n
    FROM feed_documents WHERE title_kind IN ('string', 'null') GROUP BY ALL
)
