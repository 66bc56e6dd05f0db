SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, brand) AS pos,
       brand, n, '(' || brand || ',' || n || E')\r\n' AS rank_line
FROM feed_brand_counts
