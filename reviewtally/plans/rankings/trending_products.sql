SELECT review_day, reference_name, n, CAST(coalesce(sum(n) OVER week_before, 0) AS BIGINT) AS n_prior,
       7 * n / nullif(n_prior, 0) AS growth
FROM (SELECT review_day, reference_name, count(*) AS n FROM dated_reviews WHERE reference_name IS NOT NULL GROUP BY ALL)
WINDOW week_before AS (
    PARTITION BY reference_name ORDER BY review_day RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
QUALIFY n >= 5 AND 7 * n >= 3 * n_prior
