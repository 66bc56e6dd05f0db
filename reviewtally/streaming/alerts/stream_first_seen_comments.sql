SELECT line_id, batch_id, comment_key, reference_name
FROM feed_documents
WHERE is_document
QUALIFY comment_key = 'null' OR row_number() OVER (PARTITION BY comment_key ORDER BY received_at, line_id) = 1
