SELECT line_id, batch_id, comment_key FROM feed_documents WHERE is_document
