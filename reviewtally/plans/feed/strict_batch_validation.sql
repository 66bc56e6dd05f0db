WITH judged AS (
    SELECT *, CASE job WHEN 'comment_id' THEN NOT is_document
                       WHEN 'product' THEN NOT is_document OR title_kind NOT IN ('string', 'null')
                       ELSE reference_name IS NULL END AS is_bad
    FROM (SELECT *, unnest(['product', 'brand', 'comment_id']) AS job FROM feed_documents)
)
SELECT job, batch_id, count(*) AS n_lines, count(*) FILTER (is_bad) AS n_bad,
       first(line_id ORDER BY received_at, line_id) FILTER (is_bad) AS first_bad_line_id, n_bad = 0 AS passed
FROM judged
GROUP BY job, batch_id
