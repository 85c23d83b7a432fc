SELECT item_code, forecast_date, loss_rate_pct,
       if(forecast_kg < 0, 0, forecast_kg) / (1 - coalesce(loss_rate_pct, 0) / 100) AS order_kg,
       if(range_lower_kg < 0, 0, range_lower_kg) / (1 - coalesce(loss_rate_pct, 0) / 100) AS order_lower_kg,
       if(range_upper_kg < 0, 0, range_upper_kg) / (1 - coalesce(loss_rate_pct, 0) / 100) AS order_upper_kg
FROM current_forecasts LEFT JOIN item_loss_rates USING (item_code)
