SELECT object_id, time_stamp, row_number() OVER (ORDER BY time_stamp NULLS LAST, object_id) AS pos
FROM stored_reviews
