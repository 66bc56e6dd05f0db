SELECT CAST(floor(epoch(received_at)) AS BIGINT) AS batch_id, count(*) AS n_lines,
       count(DISTINCT raw_line) AS n_distinct_lines,
       CAST(sum(strlen(raw_line)) AS BIGINT) AS n_bytes, max(strlen(raw_line)) AS max_bytes
FROM feed_lines
GROUP BY ALL
