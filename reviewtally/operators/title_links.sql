-- Pairs of different titles that share a comment id, in both directions.
WITH copies AS (SELECT DISTINCT comment_id, reference_name FROM stored_reviews)
SELECT DISTINCT a.reference_name AS title, b.reference_name AS linked_title
FROM copies AS a JOIN copies AS b ON a.comment_id = b.comment_id AND a.reference_name <> b.reference_name
