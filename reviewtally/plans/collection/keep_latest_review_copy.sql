SELECT object_id, comment_id, reference_name, time_stamp,
       CASE WHEN comment_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY comment_id) END AS n_copies
FROM stored_reviews
QUALIFY comment_id IS NULL
     OR row_number() OVER (PARTITION BY comment_id ORDER BY crawled_at DESC NULLS LAST, object_id DESC) = 1
