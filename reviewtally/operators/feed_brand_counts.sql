-- Lines per second and built-in brand.
SELECT batch_id, brand, count(*) AS n
FROM (
    SELECT line_id, batch_id, coalesce(arg_min(brand, entry_no), '其他') AS brand
    FROM feed_documents LEFT JOIN brand_aliases ON contains(lower(reference_name), alias_text)
    WHERE reference_name IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
