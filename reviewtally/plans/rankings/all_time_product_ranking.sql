SELECT row_number() OVER ranking AS pos, reference_name, n, CAST(sum(n) OVER ranking AS BIGINT) AS cumulative_n,
       cumulative_n / sum(n) OVER () AS cumulative_share
FROM (SELECT reference_name, count(*) AS n FROM stored_reviews GROUP BY ALL)
WINDOW ranking AS (ORDER BY n DESC, reference_name NULLS LAST)
