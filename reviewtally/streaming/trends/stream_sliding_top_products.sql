WITH windowed AS (
    SELECT CAST(floor(batch_id / 2) AS BIGINT) * 2 - unnest([0, 2, 4, 6, 8]) AS window_start, reference_name
    FROM feed_documents WHERE reference_name IS NOT NULL
)
SELECT window_start, window_start + 10 AS window_end,
       row_number() OVER (PARTITION BY window_start ORDER BY n DESC, reference_name) AS pos, reference_name, n
FROM (SELECT *, count(*) AS n FROM windowed GROUP BY ALL)
QUALIFY pos <= 3
