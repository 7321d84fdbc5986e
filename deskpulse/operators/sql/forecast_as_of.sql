WITH {{LATEST_FORECASTS}},
d1 AS (SELECT * FROM latest_forecasts WHERE horizon = 'D+1'),
pick AS (SELECT coalesce(max(forecast_date) FILTER (WHERE forecast_date = DATE '2025-12-09'), max(forecast_date)) AS p,
                max(forecast_date) FILTER (WHERE actual IS NOT NULL) AS last_actual FROM d1),
row_ AS (SELECT forecast_date, predicted FROM d1, pick WHERE forecast_date = p),
prev AS (SELECT arg_max(actual, forecast_date) AS previous_actual FROM d1, pick WHERE forecast_date < p AND actual IS NOT NULL),
mean_ AS (SELECT avg(actual) AS mean_actual FROM d1, pick WHERE actual IS NOT NULL AND forecast_date <> last_actual)
SELECT forecast_date, predicted, previous_actual, mean_actual,
       CASE WHEN mean_actual <> 0 THEN 100.0 * (predicted - mean_actual) / mean_actual END AS pct_vs_mean
FROM row_, prev, mean_
