WITH entries AS (
    SELECT scenario_id, generate_subscripts(overrides, 1) AS place, unnest(overrides, recursive := true)
    FROM whatif_scenarios
), wishes AS (
    SELECT scenario_id,
           bool_or(coalesce(feature, '') NOT IN ('lag_1', 'roll_mean_7', 'price_lag_1', 'day_of_week')) AS forbidden,
           bool_or(isfinite(new_value) IS NOT TRUE
                   OR feature = 'day_of_week' AND new_value NOT IN (0, 1, 2, 3, 4, 5, 6)) AS bad,
           arg_max(new_value, place) FILTER (feature = 'lag_1') AS new_lag,
           arg_max(new_value, place) FILTER (feature = 'roll_mean_7') AS new_mean,
           arg_max(new_value, place) FILTER (feature = 'price_lag_1') AS new_price,
           TRY_CAST(arg_max(new_value, place) FILTER (feature = 'day_of_week') AS INTEGER) AS new_day
    FROM entries GROUP BY scenario_id
), checked AS (
    SELECT *,
           CASE WHEN n_history_rows IS NULL THEN 'unknown_item'
                WHEN forecast_date IS NULL THEN 'no_baseline'
                WHEN forbidden THEN 'forbidden_input'
                WHEN bad THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM (SELECT scenario_id, item_code::VARCHAR AS item_code FROM whatif_scenarios)
    LEFT JOIN wishes USING (scenario_id) LEFT JOIN forward_features USING (item_code)
), inputs AS (
    SELECT scenario_id, coalesce(new_day, day_of_week) AS day_of_week,
           (coalesce(new_day, day_of_week) >= 5)::INTEGER AS is_weekend,
           (coalesce(new_day, day_of_week) IN (0, 2, 5))::INTEGER AS is_replenishment_day,
           month, day_of_year, week_of_year, coalesce(new_lag, lag_1) AS lag_1, lag_7, lag_14,
           coalesce(new_mean, roll_mean_7) AS roll_mean_7, roll_mean_14, roll_std_7, item_expanding_mean_demand,
           coalesce(new_price, price_lag_1) AS price_lag_1, price_roll_mean_7, price_change_pct_7, category_index
    FROM checked WHERE status = 'ok'
)
SELECT scenario_id, item_code, status, inputs.* EXCLUDE (scenario_id) FROM checked LEFT JOIN inputs USING (scenario_id)
