SELECT r.priority, alias_text, r.brand,
       CAST(coalesce(sum(n_reviews), 0) AS BIGINT) AS n_matched,
       CAST(coalesce(sum(n_reviews) FILTER (t.priority = r.priority), 0) AS BIGINT) AS n_won,
       CASE WHEN n_matched = 0 THEN 'unused' WHEN n_won = 0 THEN 'shadowed' ELSE 'active' END AS finding
FROM rule_aliases AS r LEFT JOIN title_rules AS t ON contains(lower(reference_name), alias_text)
GROUP BY r.priority, alias_text, r.brand
