-- The stored reviews that have a time, with their hour, day and brand. The brand of a null title is null.
SELECT stored_reviews.*, brand,
       CAST(floor(time_stamp / 3600) AS BIGINT) AS hour_no,
       CAST(floor(time_stamp / 86400) AS BIGINT) AS day_no,
       DATE '1970-01-01' + CAST(day_no AS INT) AS review_day
FROM stored_reviews LEFT JOIN title_brands USING (reference_name)
WHERE time_stamp IS NOT NULL
