WITH leaders AS (
    SELECT hour_no, brand, count(*) AS n FROM dated_reviews WHERE brand IS NOT NULL GROUP BY hour_no, brand
    QUALIFY row_number() OVER (PARTITION BY hour_no ORDER BY n DESC, brand) = 1
),
marked AS (
    SELECT *, lag(hour_no) OVER hours <> hour_no - 1 OR lag(brand) OVER hours <> brand AS opens
    FROM leaders WINDOW hours AS (ORDER BY hour_no)
)
SELECT min(hour_no) AS first_batch_id, max(hour_no) AS last_batch_id, brand,
       count(*) AS n_batches, CAST(sum(n) AS BIGINT) AS n
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY hour_no) AS run_no FROM marked)
GROUP BY brand, run_no
