WITH RECURSIVE reach(reference_name, relative) AS (
    SELECT reference_name, reference_name FROM title_brands
    UNION
    SELECT reference_name, linked_title FROM reach JOIN title_links ON title = relative
)
SELECT reach.reference_name, first(relative ORDER BY n_reviews DESC, relative) AS family_title,
       count(*) AS family_size, CAST(sum(n_reviews) AS BIGINT) AS family_reviews
FROM reach JOIN title_brands ON relative = title_brands.reference_name
GROUP BY reach.reference_name
