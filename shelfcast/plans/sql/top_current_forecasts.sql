SELECT row_number() OVER (ORDER BY forecast_kg DESC, item_code)::INTEGER AS forecast_rank,
       item_code, display_label, forecast_kg, range_lower_kg, range_upper_kg
FROM current_forecasts QUALIFY forecast_rank <= 10
