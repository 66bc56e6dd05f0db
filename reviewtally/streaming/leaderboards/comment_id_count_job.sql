SELECT batch_id, comment_key, count(*) AS n FROM feed_documents WHERE is_document GROUP BY ALL
