SELECT row_number() OVER (ORDER BY batch_id, n DESC, brand) AS message_no, batch_id,
       coalesce('(' || brand || ',' || n || ')', '') || E'\r\n' AS message
FROM (
    SELECT batch_id, brand, n FROM feed_brand_counts
    UNION ALL
    SELECT unnest(generate_series(min(batch_id), max(batch_id))), NULL, 0 FROM feed_documents
)
