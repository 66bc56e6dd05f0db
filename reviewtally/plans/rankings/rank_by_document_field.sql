WITH field_values AS (
    SELECT object_id, day_no, 'score' AS field_path, CAST(score AS VARCHAR) AS value FROM dated_reviews
    UNION ALL SELECT object_id, day_no, 'spec.color', spec.color FROM dated_reviews
    UNION ALL SELECT object_id, day_no, 'tags', unnest(tags) FROM dated_reviews
),
counts AS (
    SELECT field_path, day_no AS batch_id, coalesce(value, 'null') AS field_key, count(DISTINCT object_id) AS n
    FROM field_values GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY field_path, batch_id ORDER BY n DESC, field_key) AS pos FROM counts
