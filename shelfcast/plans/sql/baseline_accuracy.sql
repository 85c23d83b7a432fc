SELECT segment AS scope, n, n_items, mae, rmse, bias, r2, mape_pct, median_ape_pct, wape_pct, smape_pct,
       if(segment = 'top10', mape_pct <= 20, NULL) AS meets_target
FROM baseline_errors WHERE dimension = 'scope'
