SELECT line_id,
       max(content) FILTER (field_name = '_id' AND kind = '$oid' AND wrapped_type = 'VARCHAR') AS object_id,
       try_cast(max(content) FILTER (
           field_name = 'comment_id' AND kind IN ('$numberLong', 'integer', 'string')
           AND regexp_full_match(content, '-?\d+')) AS BIGINT) AS comment_id,
       epoch_ms(max(try_cast(content AS BIGINT)) FILTER (
           field_name = 'crawled_at' AND kind = '$date' AND wrapped_type IN ('BIGINT', 'UBIGINT')
           AND try_cast(content AS BIGINT) BETWEEN -62135596800000 AND 253402300799999)) AS crawled_at,
       try_cast(max(content) FILTER (
           field_name = 'price' AND kind IN ('$numberDecimal', 'integer', 'float')) AS DECIMAL(10, 2)) AS price
FROM feed_members
GROUP BY line_id
