WITH dated AS (
    SELECT *, last_known_date >= max(forecast_date) OVER () - 180 AS recent
    FROM baseline_forward_forecasts WHERE forecast_date IS NOT NULL
), pool AS (
    FROM dated WHERE volume_tier IS NOT NULL QUALIFY recent OR NOT bool_or(recent) OVER (PARTITION BY volume_tier)
), centred AS (
    SELECT volume_tier, count(*) OVER tier AS pool_size, median(forecast_kg) OVER tier AS median_forecast_kg,
           item_code, display_label, forecast_kg
    FROM pool WINDOW tier AS (PARTITION BY volume_tier)
), nearest AS (
    FROM centred
    QUALIFY abs(forecast_kg - median_forecast_kg)
         <= min(abs(forecast_kg - median_forecast_kg)) OVER (PARTITION BY volume_tier) + 1e-9
)
SELECT * FROM nearest QUALIFY item_code = min(item_code) OVER (PARTITION BY volume_tier)
