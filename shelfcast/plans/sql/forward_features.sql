WITH items AS (
    SELECT item_code, category_code, max(date) AS last_known_date, count(*) AS n_history_rows,
           list(daily_demand_kg ORDER BY date) AS kg, list(avg_selling_price ORDER BY date) AS prices,
           max(date) + [2, 1, 3, 2, 1, 2, 1][isodow(max(date))] AS forecast_date
    FROM item_day_demand GROUP BY item_code, category_code
), inputs AS (
    SELECT item_code, forecast_date,
           (isodow(forecast_date) - 1)::INTEGER AS day_of_week,
           (isodow(forecast_date) >= 6)::INTEGER AS is_weekend,
           (isodow(forecast_date) IN (1, 3, 6))::INTEGER AS is_replenishment_day,
           month(forecast_date)::INTEGER AS month,
           dayofyear(forecast_date)::INTEGER AS day_of_year,
           weekofyear(forecast_date)::INTEGER AS week_of_year,
           kg[-1] AS lag_1, kg[-7] AS lag_7, kg[-14] AS lag_14,
           round(list_sum(kg[-7:]), 3) / 7 + 0 AS roll_mean_7, list_avg(kg[-14:]) AS roll_mean_14,
           list_stddev_pop(kg[-7:]) AS roll_std_7, list_avg(kg) AS item_expanding_mean_demand,
           prices[-1] AS price_lag_1,
           if(list_count(prices[-7:]) = 7, list_avg(prices[-7:]), NULL) AS price_roll_mean_7,
           prices[-1] / nullif(prices[-8], 0) - 1 AS price_change_pct_7,
           category_index
    FROM items JOIN category_encoding USING (category_code) WHERE n_history_rows >= 14
)
SELECT item_code, last_known_date, n_history_rows, inputs.* EXCLUDE (item_code)
FROM items LEFT JOIN inputs USING (item_code)
