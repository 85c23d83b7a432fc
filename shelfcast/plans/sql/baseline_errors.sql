-- Every error measure of the seasonal-naive forecast, for every segment of every dimension.
WITH segmented AS (
    SELECT item_code, actual_kg AS y, predicted_kg AS p, abs(residual_kg) AS e,
           unnest(['scope', 'scope', 'category', 'tier', 'level']) AS dimension,
           unnest(['overall', if(volume_rank IS NULL, NULL, 'top10'), category_name, volume_tier,
                   if(actual_kg < 2, 'below_2kg', 'at_or_above_2kg')]) AS segment
    FROM baseline_holdout_forecast LEFT JOIN top10_volume_items USING (item_code)
)
SELECT dimension, segment, count(*) AS n, count(DISTINCT item_code) AS n_items,
       avg(e) AS mae, sqrt(avg(e * e)) AS rmse, avg(p - y) AS bias,
       if(count(DISTINCT y) > 1, 1 - sum(e * e) / sum((y - mean_y) ^ 2), NULL) AS r2,
       avg(100 * e / abs(y)) FILTER (y <> 0) AS mape_pct,
       median(100 * e / abs(y)) FILTER (y <> 0) AS median_ape_pct,
       100 * sum(e) / nullif(round(sum(y), 3), 0) AS wape_pct,
       avg(200 * e / (abs(y) + abs(p))) FILTER (y <> 0 OR p <> 0) AS smape_pct,
       100 * count(*) FILTER (y < 2) / count(*) AS near_zero_pct,
       round(sum(y), 3) AS total_demand_kg
FROM (SELECT *, avg(y) OVER (PARTITION BY dimension, segment) AS mean_y FROM segmented WHERE segment IS NOT NULL)
GROUP BY dimension, segment
