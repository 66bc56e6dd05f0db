SELECT batch_id,
       coalesce(string_agg('(' || brand || ',' || n || E')\r\n', '' ORDER BY n DESC, brand), '') || E'\r\n' AS message
FROM (SELECT unnest(generate_series(min(batch_id), max(batch_id))) AS batch_id FROM feed_documents)
LEFT JOIN feed_brand_counts USING (batch_id)
GROUP BY batch_id
