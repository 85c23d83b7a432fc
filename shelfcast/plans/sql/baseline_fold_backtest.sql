WITH folds AS (
    SELECT fold, count(*) AS n, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
           avg(100 * abs(miss / nullif(daily_demand_kg, 0))) AS mape_pct, avg(miss) AS bias
    FROM rolling_origin_folds
    JOIN (SELECT *, lag_7 - daily_demand_kg AS miss FROM train_days) ON date BETWEEN val_start AND val_end
    GROUP BY fold
)
SELECT *, avg(rmse) OVER () AS cv_rmse_mean, stddev_pop(rmse) OVER () AS cv_rmse_std, avg(mae) OVER () AS cv_mae_mean
FROM folds
