SELECT item_code, row_number() OVER (ORDER BY priority, display_label NULLS LAST, item_code) AS sort_position,
       display_label, forecast_status, last_known_date, idle_days
FROM baseline_forward_forecasts JOIN forecast_statuses USING (forecast_status)
