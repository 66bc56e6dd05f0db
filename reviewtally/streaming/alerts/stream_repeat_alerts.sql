SELECT line_id, comment_key, lag(line_id) OVER arrivals AS previous_line_id,
       epoch_us(received_at) - epoch_us(lag(received_at) OVER arrivals) AS gap_micros
FROM feed_documents
WHERE comment_key <> 'null'
WINDOW arrivals AS (PARTITION BY comment_key ORDER BY received_at, line_id)
QUALIFY gap_micros <= 10000000
