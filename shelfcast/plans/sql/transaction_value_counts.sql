WITH flags AS (
    SELECT 'sale_or_return' AS column_name, sale_or_return AS raw_value, quantity_kg FROM till_records
    UNION ALL
    SELECT 'discount_flag', discount_flag, quantity_kg FROM till_records
)
SELECT column_name, raw_value, count(*) AS row_count,
       count(*) FILTER (isfinite(quantity_kg) AND quantity_kg < 0) AS negative_rows
FROM flags GROUP BY ALL
