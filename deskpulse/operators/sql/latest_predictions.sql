WITH {{LATEST_FORECASTS}}
SELECT forecast_date, horizon, predicted, actual, run_ts FROM latest_forecasts
