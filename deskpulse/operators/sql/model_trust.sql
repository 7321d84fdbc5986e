WITH {{LATEST_FORECASTS}}, {{LATEST_SCORES}}, {{LATEST_DURATIONS}},
vol AS (SELECT avg(abs(predicted - actual) / abs(actual) * 100.0) FILTER (WHERE actual <> 0) AS value
        FROM latest_forecasts WHERE horizon = 'D+1' AND actual IS NOT NULL),
s AS (SELECT actual, probability FROM latest_scores WHERE actual IS NOT NULL),
r AS (SELECT actual, rank() OVER (ORDER BY probability) + (count(*) OVER (PARTITION BY probability) - 1) / 2.0 AS rk FROM s),
auc AS (SELECT CASE WHEN count(*) FILTER (WHERE actual = 1) > 0 AND count(*) FILTER (WHERE actual <> 1) > 0 THEN
          (sum(rk) FILTER (WHERE actual = 1) - count(*) FILTER (WHERE actual = 1) * (count(*) FILTER (WHERE actual = 1) + 1) / 2.0)
          / (count(*) FILTER (WHERE actual = 1) * count(*) FILTER (WHERE actual <> 1)) END AS value FROM r),
d AS (SELECT CASE WHEN actual_s / 3600.0 >= 72 THEN 6 WHEN actual_s / 3600.0 >= 24 THEN 5 WHEN actual_s / 3600.0 >= 12 THEN 4 WHEN actual_s / 3600.0 >= 4 THEN 3 WHEN actual_s / 3600.0 >= 1 THEN 2 WHEN actual_s / 3600.0 >= 0.25 THEN 1 ELSE 0 END AS band, CASE WHEN predicted_s / 3600.0 >= 72 THEN 6 WHEN predicted_s / 3600.0 >= 24 THEN 5 WHEN predicted_s / 3600.0 >= 12 THEN 4 WHEN predicted_s / 3600.0 >= 4 THEN 3 WHEN predicted_s / 3600.0 >= 1 THEN 2 WHEN predicted_s / 3600.0 >= 0.25 THEN 1 ELSE 0 END AS pband
      FROM latest_durations WHERE predicted_s IS NOT NULL),
dur AS (SELECT 100.0 * count(*) FILTER (WHERE abs(band - pband) <= 1) / count(*) AS value FROM d),
m AS (SELECT 'volume' AS model, value FROM vol UNION ALL SELECT 'risk', value FROM auc UNION ALL SELECT 'duration', value FROM dur)
SELECT model, CAST(value AS DOUBLE) AS value,
       CASE WHEN value IS NULL THEN 'red'
            WHEN model = 'volume' THEN CASE WHEN value < 10 THEN 'green' WHEN value < 20 THEN 'yellow' ELSE 'red' END
            WHEN model = 'risk' THEN CASE WHEN value >= 0.8 THEN 'green' WHEN value >= 0.7 THEN 'yellow' ELSE 'red' END
            ELSE CASE WHEN value >= 80 THEN 'green' WHEN value >= 60 THEN 'yellow' ELSE 'red' END END AS light
FROM m
