SELECT reference_name, t.brand, coalesce(arg_min(a.brand, a.entry_no), '其他') AS whole_word_brand, n_reviews
FROM title_brands AS t
LEFT JOIN brand_aliases AS a ON CASE
    WHEN regexp_full_match(alias_text, '[a-z]+')
        THEN list_contains(regexp_extract_all(lower(reference_name), '[a-z]+'), alias_text)
    ELSE contains(reference_name, alias_text) END
GROUP BY reference_name, t.brand, n_reviews
HAVING t.brand <> whole_word_brand
