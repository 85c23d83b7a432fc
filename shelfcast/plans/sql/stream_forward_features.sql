SELECT item_code, last_known_date, n_history_rows, forecast_date,
       lag_1, lag_7, lag_14, roll_mean_7, roll_mean_14, roll_std_7, item_expanding_mean_demand
FROM forward_features
