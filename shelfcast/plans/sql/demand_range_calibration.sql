WITH bounds AS (
    SELECT volume_tier, count(*) AS n,
           quantile_cont(residual_kg, 0.025) AS resid_q_lo, quantile_cont(residual_kg, 0.975) AS resid_q_hi
    FROM baseline_holdout_forecast GROUP BY volume_tier
), ranged AS (
    SELECT *, greatest(predicted_kg + resid_q_lo, 0) AS low, predicted_kg + resid_q_hi AS high
    FROM baseline_holdout_forecast JOIN bounds USING (volume_tier)
)
SELECT volume_tier, n, resid_q_lo, resid_q_hi,
       100 * count(*) FILTER (actual_kg BETWEEN low - 1e-9 AND high + 1e-9) / count(*) AS coverage_pct,
       avg(high - low) AS mean_width_kg,
       avg(100 * (high - low) / nullif(predicted_kg, 0)) AS mean_width_pct,
       median(100 * (high - low) / nullif(predicted_kg, 0)) AS median_width_pct
FROM ranged GROUP BY ALL
