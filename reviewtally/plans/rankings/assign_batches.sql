WITH batched AS (
    SELECT width_seconds, CAST(floor(time_stamp / width_seconds) AS BIGINT) AS batch_id, reference_name
    FROM (SELECT *, unnest([1, 60, 3600, 86400]) AS width_seconds FROM stored_reviews WHERE time_stamp IS NOT NULL)
)
SELECT width_seconds, batch_id, batch_id * width_seconds AS batch_start, (batch_id + 1) * width_seconds AS batch_end,
       count(*) AS n_reviews, count(DISTINCT reference_name) AS n_titles
FROM batched
GROUP BY ALL
