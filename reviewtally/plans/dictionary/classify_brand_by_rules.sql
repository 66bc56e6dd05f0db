SELECT object_id, brand, priority FROM stored_reviews LEFT JOIN title_rules USING (reference_name)
