SELECT category_code,
       (row_number() OVER (ORDER BY TRY_CAST(category_code AS BIGINT) NULLS LAST) - 1)::INTEGER AS category_index,
       count(DISTINCT item_code) AS item_count
FROM item_day_demand GROUP BY category_code
