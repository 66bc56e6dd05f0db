WITH history AS (SELECT brand, sum(n_reviews) / sum(sum(n_reviews)) OVER () AS share FROM title_brands GROUP BY brand)
SELECT batch_id, brand, n,
       n / sum(n) OVER (PARTITION BY batch_id) AS live_share,
       coalesce(share, 0) AS stored_share,
       live_share / share AS lift
FROM feed_brand_counts LEFT JOIN history USING (brand)
