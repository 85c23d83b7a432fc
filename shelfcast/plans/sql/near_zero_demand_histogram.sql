SELECT lower_kg::DOUBLE AS lower_kg, upper_kg::DOUBLE AS upper_kg, count(daily_demand_kg) AS row_count
FROM (VALUES (0, 0.5), (0.5, 1), (1, 1.5), (1.5, 2), (2, 2.5), (2.5, 3), (3, 5)) AS bins(lower_kg, upper_kg)
LEFT JOIN holdout_days ON daily_demand_kg >= lower_kg AND daily_demand_kg < upper_kg
GROUP BY ALL
