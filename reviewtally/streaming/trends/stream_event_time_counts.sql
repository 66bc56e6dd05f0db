WITH judged AS (
    SELECT time_stamp, coalesce(time_stamp < max(CAST(time_stamp AS BIGINT)) OVER earlier - 86400, false) AS is_late
    FROM feed_documents
    WHERE time_stamp <= batch_id
    WINDOW earlier AS (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT DATE '1970-01-01' + CAST(floor(time_stamp / 86400) AS INT) AS review_day,
       count(*) FILTER (NOT is_late) AS n_on_time, count(*) FILTER (is_late) AS n_late
FROM judged
GROUP BY ALL
