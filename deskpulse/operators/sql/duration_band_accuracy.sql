WITH {{LATEST_DURATIONS}},
b AS (SELECT actual_s / 3600.0 AS ah, predicted_s / 3600.0 AS ph FROM latest_durations WHERE predicted_s IS NOT NULL),
c AS (SELECT ah, ph, CASE WHEN ah >= 72 THEN 6 WHEN ah >= 24 THEN 5 WHEN ah >= 12 THEN 4 WHEN ah >= 4 THEN 3 WHEN ah >= 1 THEN 2 WHEN ah >= 0.25 THEN 1 ELSE 0 END AS band, CASE WHEN ph >= 72 THEN 6 WHEN ph >= 24 THEN 5 WHEN ph >= 12 THEN 4 WHEN ph >= 4 THEN 3 WHEN ph >= 1 THEN 2 WHEN ph >= 0.25 THEN 1 ELSE 0 END AS pband FROM b)
SELECT CAST(band AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) FILTER (WHERE band = pband) / count(*) AS exact_pct,
       100.0 * count(*) FILTER (WHERE abs(band - pband) <= 1) / count(*) AS within_one_pct,
       100.0 * count(*) FILTER (WHERE pband < band) / count(*) AS under_pct,
       quantile_cont(ah, 0.5) AS median_actual_h, quantile_cont(ph, 0.5) AS median_pred_h
FROM c GROUP BY band
