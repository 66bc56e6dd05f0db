SELECT line_id, batch_id,
       CASE WHEN NOT is_document THEN 'malformed' WHEN title_kind = 'null' THEN 'null_title'
            ELSE 'not_a_string' END AS reason,
       raw_line
FROM feed_documents
WHERE reference_name IS NULL
