-- The usable aliases of the user's dictionary.
SELECT DISTINCT priority, lower(alias) AS alias_text, brand
FROM brand_rules, unnest(aliases) AS listed(alias)
WHERE alias <> ''
