SELECT reference_name, alias_text AS matched_alias, a.brand, a.entry_no, n_reviews
FROM title_brands JOIN brand_aliases AS a ON contains(lower(reference_name), alias_text)
