SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY time_stamp DESC) AS pos, time_stamp
FROM feed_documents
WHERE time_stamp IS NOT NULL
