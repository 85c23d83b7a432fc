SELECT date, item_code,
       lag(kg, 1) OVER days AS lag_1, lag(kg, 7) OVER days AS lag_7, lag(kg, 14) OVER days AS lag_14,
       if(count(*) OVER week >= 3, avg(kg) OVER week, NULL) AS roll_mean_7,
       if(count(*) OVER fortnight >= 5, avg(kg) OVER fortnight, NULL) AS roll_mean_14,
       if(count(*) OVER week >= 3, stddev_samp(kg) OVER week, NULL) AS roll_std_7,
       if(count(*) OVER ever >= 5, avg(kg) OVER ever, NULL) AS item_expanding_mean_demand
FROM (SELECT date, item_code, daily_demand_kg AS kg FROM item_day_demand)
WINDOW days AS (PARTITION BY item_code ORDER BY date),
       week AS (PARTITION BY item_code ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       fortnight AS (PARTITION BY item_code ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       ever AS (PARTITION BY item_code ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
