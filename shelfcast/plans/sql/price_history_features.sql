SELECT date, item_code,
       lag(price) OVER days AS price_lag_1,
       if(count(price) OVER week >= 3, avg(price) OVER week, NULL) AS price_roll_mean_7,
       lag(price) OVER days / nullif(lag(price, 8) OVER days, 0) - 1 AS price_change_pct_7
FROM (SELECT date, item_code, avg_selling_price AS price FROM item_day_demand)
WINDOW days AS (PARTITION BY item_code ORDER BY date),
       week AS (PARTITION BY item_code ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
