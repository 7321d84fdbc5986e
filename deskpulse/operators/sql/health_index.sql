WITH {{CLEAN}}, {{LATEST_FORECASTS}}, {{LATEST_SCORES}}, d1 AS (SELECT * FROM latest_forecasts WHERE horizon = 'D+1'),
pick AS (SELECT coalesce(max(forecast_date) FILTER (WHERE forecast_date = DATE '2025-12-09'), max(forecast_date)) AS p,
                max(forecast_date) FILTER (WHERE actual IS NOT NULL) AS last_actual FROM d1),
fc AS (SELECT max(predicted) AS predicted,
              max(CASE WHEN (SELECT avg(actual) FROM d1, pick q WHERE actual IS NOT NULL AND forecast_date <> q.last_actual) <> 0
                  THEN 100.0 * (predicted - (SELECT avg(actual) FROM d1, pick q WHERE actual IS NOT NULL AND forecast_date <> q.last_actual))
                       / (SELECT avg(actual) FROM d1, pick q WHERE actual IS NOT NULL AND forecast_date <> q.last_actual) END) AS pct_vs_mean
       FROM d1, pick WHERE forecast_date = p),
day_ AS (SELECT * FROM clean WHERE opened_at >= TIMESTAMP '2025-12-09 00:00:00' AND opened_at < TIMESTAMP '2025-12-10 00:00:00'),
d AS (SELECT 100.0 * count(*) FILTER (WHERE sla_eligible = 'SIM' AND sla_breached = 0) / nullif(count(*) FILTER (WHERE sla_eligible = 'SIM'), 0) AS sla,
             count(*) AS a, CASE WHEN count(*) > 0 THEN 100.0 * (1 - sum(sla_breached) / count(*)) END AS no_breach FROM day_),
mt AS (SELECT 100.0 * 48 / avg(h) FILTER (WHERE h > 0 AND h <= 720) AS mttr FROM
         (SELECT (epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0 AS h FROM clean
          WHERE status IN ('Encerrado', 'Encerrado Automaticamente')
            AND resolved_at >= TIMESTAMP '2025-12-09 00:00:00' AND resolved_at < TIMESTAMP '2025-12-10 00:00:00')),
rk AS (SELECT 100.0 - avg(s.probability) * 100.0 AS risk FROM day_ JOIN latest_scores s USING (ticket_id)),
parts AS (
  SELECT least(greatest(sla, 0.0), 100.0) AS sla, least(greatest(mttr, 0.0), 100.0) AS mttr,
         least(greatest(CASE WHEN fc.predicted IS NULL THEN NULL WHEN fc.predicted = 0 AND a = 0 THEN 100.0
                             ELSE 100.0 * least(fc.predicted, a) / greatest(fc.predicted, a) END, 0.0), 100.0) AS forecast,
         least(greatest(no_breach, 0.0), 100.0) AS no_breach, least(greatest(risk, 0.0), 100.0) AS risk
  FROM d, mt, fc, rk)
SELECT 'sla' AS part, CAST(sla AS DOUBLE) AS score FROM parts
UNION ALL SELECT 'mttr', mttr FROM parts
UNION ALL SELECT 'forecast', forecast FROM parts
UNION ALL SELECT 'no_breach', no_breach FROM parts
UNION ALL SELECT 'risk', risk FROM parts
UNION ALL SELECT 'index', (coalesce(sla, 0) + coalesce(mttr, 0) + coalesce(forecast, 0) + coalesce(no_breach, 0) + coalesce(risk, 0))
   / nullif(CAST(sla IS NOT NULL AS INT) + CAST(mttr IS NOT NULL AS INT) + CAST(forecast IS NOT NULL AS INT)
            + CAST(no_breach IS NOT NULL AS INT) + CAST(risk IS NOT NULL AS INT), 0) FROM parts
