SELECT line_id, batch_id, time_stamp, epoch_ms(CAST(time_stamp AS BIGINT) * 1000) AS written_at
FROM feed_documents
WHERE time_stamp IS NOT NULL
