WITH rounded AS (
    SELECT unnest(if(volume_tier = 'high_volume', ['all', 'high_volume'], ['all'])) AS scope, item_code, display_label,
           round_even(round(forecast_kg * 10, 8), 0) / 10 + 0 AS forecast,
           round_even(round(recent_avg_kg * 10, 8), 0) / 10 + 0 AS recent,
           round_even(round(range_lower_kg * 10, 8), 0) / 10 + 0 AS low,
           round_even(round(range_upper_kg * 10, 8), 0) / 10 + 0 AS high,
           round_even(round(change_pct, 9), 0)::BIGINT AS change
    FROM current_forecasts
)
SELECT scope, item_code,
       if(scope = 'all', row_number() OVER (PARTITION BY scope ORDER BY display_label NULLS LAST, item_code),
                         row_number() OVER (PARTITION BY scope ORDER BY forecast DESC, item_code)) AS sort_position,
       display_label, forecast AS forecast_kg, recent AS recent_avg_kg,
       change || '%' AS change_text, printf('%.1f – %.1f kg', low, high) AS range_text
FROM rounded
