WITH {{LATEST_DURATIONS}},
b AS (SELECT abs(predicted_s - actual_s) AS e FROM latest_durations WHERE predicted_s IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n, quantile_cont(e, 0.5) / 60.0 AS median_abs_min,
       avg(CAST(e <= 900.0 AS DOUBLE)) * 100.0 AS within_15, avg(CAST(e <= 1800.0 AS DOUBLE)) * 100.0 AS within_30,
       avg(CAST(e <= 3600.0 AS DOUBLE)) * 100.0 AS within_60, avg(CAST(e <= 7200.0 AS DOUBLE)) * 100.0 AS within_120
FROM b
