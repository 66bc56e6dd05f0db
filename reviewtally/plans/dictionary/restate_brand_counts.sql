WITH verdicts AS (
    SELECT review_day, brand, true AS is_old FROM dated_reviews WHERE brand IS NOT NULL
    UNION ALL
    SELECT review_day, title_rules.brand, false FROM dated_reviews JOIN title_rules USING (reference_name)
)
SELECT review_day, brand, count(*) FILTER (is_old) AS n_old, count(*) FILTER (NOT is_old) AS n_new
FROM verdicts
GROUP BY review_day, brand
HAVING n_old <> n_new
