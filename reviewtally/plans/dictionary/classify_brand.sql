SELECT object_id, reference_name, brand FROM stored_reviews LEFT JOIN title_brands USING (reference_name)
