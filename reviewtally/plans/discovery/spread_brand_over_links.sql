WITH RECURSIVE nearest(reference_name, hops, entry_no) USING KEY (reference_name) AS (
    SELECT reference_name, 0, entry_no FROM title_brands WHERE entry_no IS NOT NULL
    UNION ALL
    SELECT linked_title, min(hops) + 1, min(entry_no)
    FROM nearest JOIN title_links ON title = reference_name
    WHERE linked_title NOT IN (SELECT reference_name FROM recurring.nearest)
    GROUP BY linked_title
)
SELECT reference_name, coalesce(entries.brand, '其他') AS inferred_brand, hops, n_reviews
FROM title_brands AS t
LEFT JOIN nearest USING (reference_name)
LEFT JOIN (SELECT DISTINCT entry_no, brand FROM brand_aliases) AS entries ON entries.entry_no = nearest.entry_no
WHERE t.entry_no IS NULL
