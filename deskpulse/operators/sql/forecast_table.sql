WITH {{LATEST_FORECASTS}}
SELECT forecast_date, horizon, predicted, actual,
       CASE WHEN actual IS NOT NULL THEN 'backtest' ELSE 'projection' END AS origin,
       CAST(predicted - actual AS DOUBLE) AS error
FROM latest_forecasts
