SELECT category_code, date_trunc('month', date)::DATE AS month_start, sum(daily_demand_kg) AS sold_kg,
       coalesce(sum(daily_demand_kg * loss_rate_pct / (100 - loss_rate_pct)), 0) AS loss_kg,
       coalesce(sum(daily_demand_kg) FILTER (loss_rate_pct IS NULL), 0) AS unrated_kg,
       coalesce(sum(daily_demand_kg * loss_rate_pct / (100 - loss_rate_pct) * wholesale_price), 0) AS loss_cost
FROM item_day_demand
JOIN demand_with_wholesale_price USING (date, item_code, daily_demand_kg)
LEFT JOIN item_loss_rates USING (item_code)
WHERE daily_demand_kg > 0
GROUP BY ALL
