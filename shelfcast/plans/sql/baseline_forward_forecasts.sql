SELECT item_code, category_name, category_name || ' — Item ' || right(item_code, 6) AS display_label, volume_tier,
       last_known_date, forecast_date, idle_days,
       CASE WHEN forecast_date IS NULL THEN 'No forecast available'
            WHEN idle_days <= 90 THEN 'Current forecast'
            ELSE 'Older activity — treat with caution' END AS forecast_status,
       lag_7 AS forecast_kg,
       if(lag_7 + resid_q_lo < 0, 0, lag_7 + resid_q_lo) AS range_lower_kg, lag_7 + resid_q_hi AS range_upper_kg,
       lag_1 AS previous_day_kg, roll_mean_7 AS recent_avg_kg,
       100 * (lag_7 - roll_mean_7) / nullif(roll_mean_7, 0) AS change_pct
FROM (SELECT *, (max(last_known_date) OVER () - last_known_date)::INTEGER AS idle_days FROM forward_features)
JOIN (SELECT DISTINCT item_code, category_name FROM item_day_demand) USING (item_code)
LEFT JOIN volume_tiers USING (item_code)
LEFT JOIN demand_range_calibration USING (volume_tier)
