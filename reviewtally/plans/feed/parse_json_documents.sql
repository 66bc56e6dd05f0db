SELECT line_id, is_document, reference_name, comment_key, time_stamp FROM feed_documents
