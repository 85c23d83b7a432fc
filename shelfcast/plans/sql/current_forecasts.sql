SELECT * FROM baseline_forward_forecasts WHERE forecast_status = 'Current forecast'
