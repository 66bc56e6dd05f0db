SELECT field_name, kind AS json_kind, count(*) AS n_lines,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM feed_members JOIN feed_documents USING (line_id)
WHERE field_name IS NOT NULL
GROUP BY ALL
