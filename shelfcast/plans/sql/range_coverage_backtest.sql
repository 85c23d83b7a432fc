WITH marked AS (
    SELECT *, date > max(date) OVER () - 30 AS unseen FROM baseline_holdout_forecast
), bounds AS (
    SELECT volume_tier, count(*) AS calibration_rows,
           quantile_cont(residual_kg, 0.025) AS resid_q_lo, quantile_cont(residual_kg, 0.975) AS resid_q_hi
    FROM marked WHERE NOT unseen GROUP BY volume_tier
), ranged AS (
    SELECT *, greatest(predicted_kg + resid_q_lo, 0) AS low, predicted_kg + resid_q_hi AS high
    FROM marked JOIN bounds USING (volume_tier) WHERE unseen
)
SELECT volume_tier, count(*) AS test_rows, calibration_rows, resid_q_lo, resid_q_hi,
       100 * count(*) FILTER (actual_kg BETWEEN low - 1e-9 AND high + 1e-9) / count(*) AS coverage_pct,
       avg(high - low) AS mean_width_kg,
       avg(100 * (high - low) / nullif(predicted_kg, 0)) AS mean_width_pct,
       median(100 * (high - low) / nullif(predicted_kg, 0)) AS median_width_pct
FROM ranged GROUP BY ALL
