SELECT winner, loser, count(*) AS n_titles, CAST(sum(n_reviews) AS BIGINT) AS n_reviews
FROM (
    SELECT DISTINCT reference_name, n_reviews, t.brand AS winner, a.brand AS loser
    FROM title_brands AS t
    JOIN brand_aliases AS a ON contains(lower(reference_name), alias_text) AND a.entry_no > t.entry_no
)
GROUP BY ALL
