SELECT comment_id, count(*) AS n_copies,
       count(DISTINCT reference_name) AS n_titles, count(DISTINCT time_stamp) AS n_time_stamps,
       min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at,
       n_titles > 1 OR n_time_stamps > 1 AS copies_disagree
FROM stored_reviews
WHERE comment_id IS NOT NULL
GROUP BY comment_id
HAVING n_copies > 1
