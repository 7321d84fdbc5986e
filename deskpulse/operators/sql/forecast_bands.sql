WITH {{LATEST_FORECASTS}},
d1 AS (SELECT * FROM latest_forecasts WHERE horizon = 'D+1'),
m AS (SELECT coalesce(least(greatest(avg(abs(predicted - actual) / actual * 100.0) FILTER (WHERE actual > 0), 3.0), 60.0), 12.0) AS mape FROM d1),
recent AS (SELECT * FROM d1 ORDER BY forecast_date DESC LIMIT 60)
SELECT forecast_date, predicted, predicted * (1 - mape / 100.0) AS lo, predicted * (1 + mape / 100.0) AS hi FROM recent, m
