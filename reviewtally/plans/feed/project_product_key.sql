SELECT line_id, batch_id, reference_name FROM feed_documents WHERE title_kind IN ('string', 'null')
