SELECT date, item_code, category_name, volume_tier,
       daily_demand_kg AS actual_kg, lag_7 AS predicted_kg, daily_demand_kg - lag_7 AS residual_kg
FROM holdout_days LEFT JOIN volume_tiers USING (item_code)
