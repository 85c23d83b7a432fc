SELECT item_code, train_rows, mean_demand_kg,
       CASE WHEN mean_demand_kg <= quantile_cont(mean_demand_kg, 1 / 3) OVER () THEN 'low_volume'
            WHEN mean_demand_kg <= quantile_cont(mean_demand_kg, 2 / 3) OVER () THEN 'mid_volume'
            ELSE 'high_volume' END AS volume_tier
FROM item_volumes
