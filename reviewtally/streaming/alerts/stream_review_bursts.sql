WITH gaps AS (
    SELECT reference_name, time_stamp,
           CAST(time_stamp AS BIGINT) - lag(time_stamp) OVER (PARTITION BY reference_name ORDER BY time_stamp) AS gap
    FROM stored_reviews
    WHERE reference_name IS NOT NULL AND time_stamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY reference_name ORDER BY time_stamp) AS session_no
    FROM gaps
)
SELECT reference_name, min(time_stamp) AS first_stamp, max(time_stamp) AS last_stamp, count(*) AS n
FROM numbered
GROUP BY reference_name, session_no
HAVING n >= 5
