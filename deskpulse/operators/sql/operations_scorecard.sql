WITH {{CLEAN}}, {{LATEST_FORECASTS}}, {{LATEST_SCORES}}, d1 AS (SELECT * FROM latest_forecasts WHERE horizon = 'D+1'),
pick AS (SELECT coalesce(max(forecast_date) FILTER (WHERE forecast_date = DATE '2025-12-09'), max(forecast_date)) AS p,
                max(forecast_date) FILTER (WHERE actual IS NOT NULL) AS last_actual FROM d1),
fc AS (SELECT max(predicted) AS predicted,
              max(CASE WHEN (SELECT avg(actual) FROM d1, pick q WHERE actual IS NOT NULL AND forecast_date <> q.last_actual) <> 0
                  THEN 100.0 * (predicted - (SELECT avg(actual) FROM d1, pick q WHERE actual IS NOT NULL AND forecast_date <> q.last_actual))
                       / (SELECT avg(actual) FROM d1, pick q WHERE actual IS NOT NULL AND forecast_date <> q.last_actual) END) AS pct_vs_mean
       FROM d1, pick WHERE forecast_date = p),
day_ AS (SELECT * FROM clean WHERE opened_at >= TIMESTAMP '2025-12-09 00:00:00' AND opened_at < TIMESTAMP '2025-12-10 00:00:00'),
c AS (SELECT count(*) AS day_tickets, count(*) FILTER (WHERE priority IN ('1 - Crítica', '2 - Alta')) AS p1p2,
             count(*) FILTER (WHERE status NOT IN ('Sem Intervenção', 'Encerrado Automaticamente')) AS human,
             count(*) FILTER (WHERE status IN ('Sem Intervenção', 'Encerrado Automaticamente')) AS auto FROM day_),
r AS (SELECT count(*) FILTER (WHERE s.probability * 100.0 > 75) AS r75, count(*) FILTER (WHERE s.probability * 100.0 > 90) AS r90
      FROM day_ d JOIN latest_scores s USING (ticket_id)),
b AS (SELECT coalesce(sum(sla_breached) FILTER (WHERE opened_at >= TIMESTAMP '2025-12-01 00:00:00'), 0) AS bm,
             coalesce(sum(sla_breached) FILTER (WHERE opened_at < TIMESTAMP '2025-12-01 00:00:00'), 0) AS bp
      FROM clean WHERE opened_at >= TIMESTAMP '2025-11-01 00:00:00' AND opened_at < TIMESTAMP '2025-12-10 00:00:00')
SELECT CAST(day_tickets AS BIGINT) AS day_tickets, CAST(fc.predicted AS BIGINT) AS forecast, fc.pct_vs_mean AS forecast_vs_mean,
       CAST(p1p2 AS BIGINT) AS p1p2, CAST(human AS BIGINT) AS human, CAST(auto AS BIGINT) AS auto,
       CAST(r75 AS BIGINT) AS risk_over_75, CAST(r90 AS BIGINT) AS risk_over_90,
       CAST(bm AS BIGINT) AS breaches_month, CAST(bp AS BIGINT) AS breaches_prev_month
FROM c, fc, r, b
