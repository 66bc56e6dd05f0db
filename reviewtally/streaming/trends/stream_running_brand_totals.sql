WITH totals AS (
    SELECT now.batch_id, brand,
           CAST(coalesce(sum(n) FILTER (seen.batch_id = now.batch_id), 0) AS BIGINT) AS n,
           CAST(sum(n) AS BIGINT) AS total_n
    FROM (SELECT DISTINCT batch_id FROM feed_brand_counts) AS now
    JOIN feed_brand_counts AS seen ON seen.batch_id <= now.batch_id
    GROUP BY now.batch_id, brand
)
SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY total_n DESC, brand) AS pos FROM totals
