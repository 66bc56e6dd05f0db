-- Each distinct stored title with its reviews and its built-in brand.
SELECT reference_name, n_reviews, min(entry_no) AS entry_no, coalesce(arg_min(brand, entry_no), '其他') AS brand
FROM (SELECT reference_name, count(*) AS n_reviews FROM stored_reviews WHERE reference_name IS NOT NULL GROUP BY ALL)
LEFT JOIN brand_aliases ON contains(lower(reference_name), alias_text)
GROUP BY ALL
