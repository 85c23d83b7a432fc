WITH filled AS (
    SELECT 'till_records' AS table_name, count(*) AS row_count,
           count(sale_date) AS sale_date,
           count(sale_time) AS sale_time,
           count(item_code) AS item_code,
           count(CASE WHEN isfinite(quantity_kg) THEN quantity_kg END) AS quantity_kg,
           count(CASE WHEN isfinite(unit_price) THEN unit_price END) AS unit_price,
           count(sale_or_return) AS sale_or_return,
           count(discount_flag) AS discount_flag
    FROM till_records
    UNION ALL BY NAME
    SELECT 'item_master' AS table_name, count(*) AS row_count,
           count(item_code) AS item_code,
           count(item_name) AS item_name,
           count(category_code) AS category_code,
           count(category_name) AS category_name
    FROM item_master
    UNION ALL BY NAME
    SELECT 'wholesale_prices' AS table_name, count(*) AS row_count,
           count(price_date) AS price_date,
           count(item_code) AS item_code,
           count(CASE WHEN isfinite(wholesale_price) THEN wholesale_price END) AS wholesale_price
    FROM wholesale_prices
    UNION ALL BY NAME
    SELECT 'loss_rates' AS table_name, count(*) AS row_count,
           count(item_code) AS item_code,
           count(item_name) AS item_name,
           count(loss_rate_pct) AS loss_rate_pct
    FROM loss_rates
)
SELECT table_name, column_name, row_count, row_count - present AS missing_count
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE present)
