SELECT object_id, count(line_id) AS n_sent,
       CASE WHEN n_sent = 0 THEN 'not_sent'
            WHEN count(kept.object_id) = 0 THEN 'not_stored'
            WHEN bool_or(sent.reference_name IS DISTINCT FROM kept.reference_name) THEN 'title_differs'
            WHEN n_sent > 1 THEN 'sent_repeatedly'
            ELSE 'ok' END AS finding
FROM stored_reviews AS kept
FULL JOIN (SELECT * FROM feed_documents WHERE object_id IS NOT NULL) AS sent USING (object_id)
GROUP BY object_id
