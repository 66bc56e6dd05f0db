WITH crawled AS (
    SELECT CAST(crawled_at AS DATE) - DATE '1970-01-01' AS batch_id, reference_name, brand, comment_id
    FROM stored_reviews LEFT JOIN title_brands USING (reference_name)
    WHERE crawled_at IS NOT NULL
),
titles AS (
    SELECT batch_id, reference_name AS top_title, count(*) AS top_title_n FROM crawled GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY top_title_n DESC, top_title NULLS LAST) = 1
),
brands AS (
    SELECT batch_id, brand AS top_brand, count(*) AS top_brand_n FROM crawled WHERE brand IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY top_brand_n DESC, top_brand) = 1
),
days AS (
    SELECT batch_id, count(*) AS n_reviews,
           count(DISTINCT coalesce(CAST(comment_id AS VARCHAR), 'null')) AS n_comment_keys
    FROM crawled GROUP BY ALL
)
SELECT batch_id, n_reviews, top_title, top_title_n, top_brand, top_brand_n, n_comment_keys
FROM days JOIN titles USING (batch_id) LEFT JOIN brands USING (batch_id)
