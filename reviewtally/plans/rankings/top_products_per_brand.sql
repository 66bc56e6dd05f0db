WITH counts AS (
    SELECT CAST(date_trunc('month', review_day) AS DATE) AS month_start, brand, reference_name, count(*) AS n
    FROM dated_reviews WHERE brand IS NOT NULL GROUP BY ALL
)
SELECT month_start, brand, row_number() OVER (PARTITION BY month_start, brand ORDER BY n DESC, reference_name) AS pos,
       reference_name, n, n / sum(n) OVER (PARTITION BY month_start, brand) AS share_of_brand
FROM counts
QUALIFY pos <= 3
