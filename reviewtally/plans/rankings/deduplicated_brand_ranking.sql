WITH marked AS (
    SELECT *, comment_id IS NULL
              OR row_number() OVER (PARTITION BY comment_id ORDER BY time_stamp, object_id) = 1 AS is_original
    FROM dated_reviews WHERE brand IS NOT NULL
)
SELECT review_day, brand,
       n_raw, row_number() OVER (PARTITION BY review_day ORDER BY n_raw DESC, brand) AS pos_raw,
       n_original, row_number() OVER (PARTITION BY review_day ORDER BY n_original DESC, brand) AS pos_original
FROM (SELECT review_day, brand, count(*) AS n_raw, count(*) FILTER (is_original) AS n_original FROM marked GROUP BY ALL)
