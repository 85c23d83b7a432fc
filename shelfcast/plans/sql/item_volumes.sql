SELECT item_code, count(*) AS train_rows, round(sum(daily_demand_kg), 3) AS total_demand_kg,
       round(sum(daily_demand_kg) * 1000) / (count(*) * 1000) AS mean_demand_kg
FROM train_days GROUP BY item_code
