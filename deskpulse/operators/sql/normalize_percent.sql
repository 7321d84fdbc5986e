WITH per_run AS (
  SELECT run_ts, count(risk_pct) FILTER (WHERE risk_pct <= 1) > 0.9 * count(risk_pct) AS frac FROM breach_scores GROUP BY run_ts
)
SELECT b.ticket_id, b.run_ts, CAST(CASE WHEN p.frac THEN b.risk_pct * 100.0 ELSE b.risk_pct END AS DOUBLE) AS pct
FROM breach_scores b LEFT JOIN per_run p USING (run_ts)
