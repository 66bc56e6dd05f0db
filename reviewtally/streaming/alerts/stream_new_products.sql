SELECT reference_name, line_id AS first_line_id, batch_id AS first_batch_id
FROM feed_documents ANTI JOIN stored_reviews USING (reference_name)
WHERE reference_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY reference_name ORDER BY received_at, line_id) = 1
