WITH segmented AS (
    SELECT date - (isodow(date) - 1)::INTEGER AS week_start, actual_kg, residual_kg,
           unnest(['overall', if(volume_rank IS NULL, NULL, 'top10'), volume_tier]) AS segment
    FROM baseline_holdout_forecast LEFT JOIN top10_volume_items USING (item_code)
), weeks AS (
    SELECT week_start, segment, count(*) AS n, sqrt(avg(residual_kg ^ 2)) AS rmse, avg(abs(residual_kg)) AS mae,
           avg(100 * abs(residual_kg / nullif(actual_kg, 0))) AS mape_pct, avg(-residual_kg) AS bias
    FROM segmented WHERE segment IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT week_start, 'overall' AS segment, max(mape_pct) - min(mape_pct) AS tier_gap_pp
    FROM weeks WHERE weeks.segment LIKE '%volume' GROUP BY week_start
)
SELECT * FROM weeks LEFT JOIN gaps USING (week_start, segment)
