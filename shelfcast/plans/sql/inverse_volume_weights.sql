WITH scaled AS (
    SELECT date, item_code, (1 / (mean_demand_kg + 1)) / avg(1 / (mean_demand_kg + 1)) OVER () AS uncapped_weight
    FROM train_days JOIN item_volumes USING (item_code) WHERE mean_demand_kg > -1
)
SELECT *, least(uncapped_weight, (SELECT quantile_cont(uncapped_weight, 0.99) FROM scaled)) AS weight FROM scaled
