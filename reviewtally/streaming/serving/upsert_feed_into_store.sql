WITH sent AS (
    SELECT * FROM feed_documents
    WHERE object_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT object_id, sent.reference_name, sent.time_stamp,
       CASE WHEN kept.object_id IS NULL THEN 'inserted'
            WHEN sent.reference_name IS DISTINCT FROM kept.reference_name
              OR sent.time_stamp IS DISTINCT FROM kept.time_stamp THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM sent LEFT JOIN stored_reviews AS kept USING (object_id)
UNION ALL
SELECT object_id, reference_name, time_stamp, 'unchanged' FROM stored_reviews ANTI JOIN sent USING (object_id)
