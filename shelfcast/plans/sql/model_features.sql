SELECT * EXCLUDE (avg_selling_price, transaction_count, negative_net_demand_flag, item_count)
FROM item_day_demand
JOIN calendar_features USING (date)
JOIN demand_history_features USING (date, item_code)
JOIN price_history_features USING (date, item_code)
JOIN category_encoding USING (category_code)
WHERE lag_14 IS NOT NULL
