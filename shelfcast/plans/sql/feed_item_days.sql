SELECT feed, date, item_code, category_code, category_name,
       round(coalesce(sum(quantity_kg), 0), 3) + 0 AS daily_demand_kg,
       avg(unit_price) AS avg_selling_price,
       count(quantity_kg) AS transaction_count,
       daily_demand_kg < 0 AS negative_net_demand_flag
FROM feed_transactions
WHERE date IS NOT NULL AND item_code IS NOT NULL
GROUP BY feed, date, item_code, category_code, category_name
