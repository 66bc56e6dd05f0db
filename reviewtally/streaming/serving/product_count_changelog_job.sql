WITH states AS (
    SELECT object_id, NULL AS batch_id, reference_name FROM stored_reviews
    UNION ALL
    SELECT object_id, batch_id, reference_name FROM feed_documents
    WHERE object_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id, batch_id ORDER BY received_at DESC, line_id DESC) = 1
),
moves AS (
    SELECT *, lag(reference_name) OVER in_order AS old_name, row_number() OVER in_order > 1 AS is_known
    FROM states
    WINDOW in_order AS (PARTITION BY object_id ORDER BY batch_id NULLS FIRST)
    QUALIFY NOT is_known OR old_name IS DISTINCT FROM reference_name
),
changes AS (
    SELECT batch_id, reference_name, count(*) FILTER (is_gain) AS n_added, count(*) FILTER (NOT is_gain) AS n_retracted
    FROM (
        SELECT batch_id, reference_name, true AS is_gain FROM moves
        UNION ALL
        SELECT batch_id, old_name, false FROM moves WHERE is_known
    )
    GROUP BY ALL
)
SELECT *, CAST(sum(n_added - n_retracted) OVER so_far AS BIGINT) AS total_n
FROM changes
WINDOW so_far AS (PARTITION BY reference_name ORDER BY batch_id NULLS FIRST)
QUALIFY batch_id IS NOT NULL
