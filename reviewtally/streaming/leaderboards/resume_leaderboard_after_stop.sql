WITH branded AS (
    SELECT line_id, received_at, batch_id, coalesce(arg_min(brand, entry_no), '其他') AS brand
    FROM feed_documents LEFT JOIN brand_aliases ON contains(lower(reference_name), alias_text)
    WHERE reference_name IS NOT NULL
    GROUP BY ALL
)
SELECT run_no, batch_id, brand, count(*) AS n
FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM branded)
WHERE run_no > 1
   OR 2 * epoch_us(received_at) < (SELECT epoch_us(min(received_at)) + epoch_us(max(received_at)) FROM feed_lines)
GROUP BY ALL
