-- Each distinct stored title with the user's rule that decides it.
SELECT reference_name, n_reviews, min(priority) AS priority, coalesce(arg_min(r.brand, priority), '其他') AS brand
FROM title_brands LEFT JOIN rule_aliases AS r ON contains(lower(reference_name), alias_text)
GROUP BY ALL
