WITH counts AS (
    SELECT CAST(date_trunc('week', review_day) AS DATE) AS week_start, reference_name, count(*) AS n
    FROM dated_reviews WHERE reference_name IS NOT NULL GROUP BY ALL
),
chart AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n DESC, reference_name) AS pos FROM counts)
SELECT chart.*, previous_pos, previous_pos - pos AS places_gained
FROM chart
LEFT JOIN (SELECT week_start + 7 AS week_start, reference_name, pos AS previous_pos FROM chart)
    USING (week_start, reference_name)
