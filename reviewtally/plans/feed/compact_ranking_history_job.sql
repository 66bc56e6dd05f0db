WITH counted AS (
    SELECT batch_id, reference_name,
           CASE WHEN floor(batch_id / 60) = floor(max(batch_id) OVER () / 60) THEN 1 ELSE 60 END AS width_seconds
    FROM feed_documents WHERE title_kind IN ('string', 'null')
)
SELECT period_start, width_seconds,
       row_number() OVER (PARTITION BY period_start ORDER BY n DESC, reference_name NULLS LAST) AS pos,
       reference_name, n
FROM (
    SELECT CAST(floor(batch_id / width_seconds) AS BIGINT) * width_seconds AS period_start, width_seconds,
           reference_name, count(*) AS n
    FROM counted GROUP BY ALL
)
