WITH requests AS (
    SELECT DISTINCT request_id, forecast_date AS day, category_code::VARCHAR AS category_code,
           if(isfinite(demand_lag_1), demand_lag_1, NULL) AS lag_1,
           if(isfinite(demand_lag_7), demand_lag_7, NULL) AS lag_7,
           if(isfinite(demand_lag_14), demand_lag_14, NULL) AS lag_14,
           if(isfinite(demand_roll_mean_7), demand_roll_mean_7, NULL) AS roll_mean_7,
           if(isfinite(demand_roll_mean_14), demand_roll_mean_14, NULL) AS roll_mean_14,
           if(isfinite(demand_roll_std_7), demand_roll_std_7, 0) AS roll_std_7,
           if(isfinite(item_historical_avg_demand), item_historical_avg_demand, NULL) AS item_expanding_mean_demand,
           if(isfinite(price_lag_1), price_lag_1, 0) AS price_lag_1,
           if(isfinite(price_roll_mean_7), price_roll_mean_7, 0) AS price_roll_mean_7,
           if(isfinite(price_change_pct_7), price_change_pct_7, 0) AS price_change_pct_7
    FROM score_requests
), checked AS (
    SELECT *, CASE WHEN strftime(try_strptime(day, '%Y-%m-%d'), '%Y-%m-%d') = day
                   THEN TRY_CAST(day AS DATE) END AS date,
           [lag_1, lag_7, lag_14, roll_mean_7, roll_mean_14, roll_std_7, item_expanding_mean_demand] AS kg,
           CASE WHEN day IS NULL OR category_code IS NULL OR list_count(kg) < 7 THEN 'missing_field'
                WHEN date IS NULL THEN 'bad_date'
                WHEN list_min(kg) < 0 THEN 'negative_value'
                WHEN category_code NOT IN (SELECT category_code FROM train_days) THEN 'unknown_category'
                ELSE 'valid' END AS status
    FROM requests
), inputs AS (
    SELECT request_id,
           (isodow(date) - 1)::INTEGER AS day_of_week,
           (isodow(date) >= 6)::INTEGER AS is_weekend,
           (isodow(date) IN (1, 3, 6))::INTEGER AS is_replenishment_day,
           month(date)::INTEGER AS month,
           dayofyear(date)::INTEGER AS day_of_year,
           weekofyear(date)::INTEGER AS week_of_year,
           lag_1, lag_7, lag_14, roll_mean_7, roll_mean_14, roll_std_7, item_expanding_mean_demand,
           price_lag_1, price_roll_mean_7, price_change_pct_7, category_index
    FROM checked JOIN category_encoding USING (category_code) WHERE status = 'valid'
)
SELECT request_id, status, inputs.* EXCLUDE (request_id) FROM checked LEFT JOIN inputs USING (request_id)
