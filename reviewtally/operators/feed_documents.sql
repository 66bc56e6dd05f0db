-- Every feed line with its one-second batch and the keys that the jobs read.
WITH fields AS (
    SELECT line_id,
           coalesce(max(kind) FILTER (field_name = 'reference_name'), 'null') AS title_kind,
           max(content) FILTER (field_name = 'reference_name' AND kind = 'string') AS reference_name,
           coalesce(max(content) FILTER (field_name = 'comment_id'), 'null') AS comment_key,
           try_cast(max(content) FILTER (field_name = 'time_stamp' AND kind = 'integer') AS INT) AS time_stamp,
           max(content) FILTER (field_name = '_id' AND kind = '$oid' AND wrapped_type = 'VARCHAR') AS object_id
    FROM feed_members
    GROUP BY line_id
)
SELECT *, CAST(floor(epoch(received_at)) AS BIGINT) AS batch_id, title_kind IS NOT NULL AS is_document
FROM feed_lines LEFT JOIN fields USING (line_id)
