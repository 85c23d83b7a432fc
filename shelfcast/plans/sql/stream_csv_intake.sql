SELECT sale_date AS date, t.item_code::VARCHAR AS item_code,
       coalesce(m.category_code::VARCHAR, 'UNKNOWN') AS category_code,
       if(m.category_code IS NULL, 'Unknown', m.category_name) AS category_name,
       round(coalesce(sum(quantity_kg), 0), 3) + 0 AS daily_demand_kg,
       avg(unit_price) AS avg_selling_price,
       count(quantity_kg) AS transaction_count,
       daily_demand_kg < 0 AS negative_net_demand_flag
FROM (SELECT DISTINCT * EXCLUDE (file_id, record_no) FROM csv_load_transactions) t
LEFT JOIN item_master m ON m.item_code = t.item_code
WHERE sale_date IS NOT NULL AND t.item_code IS NOT NULL
GROUP BY 1, 2, 3, 4
