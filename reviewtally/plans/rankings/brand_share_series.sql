WITH filled AS (
    SELECT review_day, every_brand.brand, count(*) FILTER (every_brand.brand = dated_reviews.brand) AS n
    FROM dated_reviews JOIN every_brand ON dated_reviews.brand IS NOT NULL
    GROUP BY review_day, every_brand.brand
)
SELECT *, n / sum(n) OVER (PARTITION BY review_day) AS day_share,
       CAST(sum(n) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS BIGINT) AS n_7_days,
       CAST(sum(n) OVER days AS BIGINT) AS running_n
FROM filled
WINDOW days AS (PARTITION BY brand ORDER BY review_day)
