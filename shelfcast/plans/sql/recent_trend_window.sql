WITH recent AS (
    SELECT item_code, date, row_number() OVER (PARTITION BY item_code ORDER BY date DESC)::INTEGER AS rows_back,
           daily_demand_kg AS demand_kg
    FROM item_day_demand QUALIFY rows_back <= 120 AND count(*) OVER (PARTITION BY item_code) >= 14
), links AS (
    SELECT item_code, 1 AS rows_back, forecast_date, forecast_kg, range_lower_kg, range_upper_kg
    FROM baseline_forward_forecasts
)
SELECT * FROM recent LEFT JOIN links USING (item_code, rows_back)
