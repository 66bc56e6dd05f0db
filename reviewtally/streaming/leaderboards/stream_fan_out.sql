WITH ranking AS (
    SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, brand) AS pos, brand, n
    FROM feed_brand_counts
)
SELECT 'full' AS sink, * FROM ranking
UNION ALL
SELECT 'podium', * FROM ranking WHERE pos <= 3
