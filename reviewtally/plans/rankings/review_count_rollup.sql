SELECT coalesce(month_text, 'all') AS review_month, coalesce(label, 'all') AS brand, count(*) AS n_reviews,
       count(DISTINCT reference_name) AS n_titles, count(DISTINCT comment_id) AS n_comment_ids
FROM (
    SELECT strftime(review_day, '%Y-%m') AS month_text, brand AS label, reference_name, comment_id
    FROM dated_reviews WHERE brand IS NOT NULL
)
GROUP BY CUBE (month_text, label)
