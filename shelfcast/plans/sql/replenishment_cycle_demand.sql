SELECT item_code, date - [0, 1, 0, 1, 2, 0, 1][isodow(date)] AS cycle_start,
       [2, 2, 3, 3, 3, 2, 2][isodow(date)] AS cycle_days,
       count(*) AS recorded_days, round(sum(daily_demand_kg), 3) + 0 AS demand_kg, max(daily_demand_kg) AS peak_day_kg
FROM item_day_demand GROUP BY ALL
