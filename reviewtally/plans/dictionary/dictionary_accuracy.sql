WITH judged AS (
    SELECT checked_brand, coalesce((
        SELECT arg_min(brand, entry_no) FROM brand_aliases WHERE contains(lower(reference_name), alias_text)
    ), '其他') AS predicted
    FROM title_labels
    WHERE reference_name IS NOT NULL AND checked_brand IS NOT NULL
)
SELECT brand,
       count(*) FILTER (predicted = brand) AS n_predicted,
       count(*) FILTER (checked_brand = brand) AS n_checked,
       count(*) FILTER (predicted = checked_brand) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS brand_precision, n_correct / nullif(n_checked, 0) AS brand_recall
FROM (SELECT predicted AS brand FROM judged UNION SELECT checked_brand FROM judged)
JOIN judged ON brand IN (predicted, checked_brand)
GROUP BY brand
