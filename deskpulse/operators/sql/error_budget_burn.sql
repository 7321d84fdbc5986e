WITH {{CLEAN}},
cal AS (SELECT CAST(unnest(range(DATE '2025-12-01', DATE '2025-12-10', INTERVAL 1 DAY)) AS DATE) AS day),
d AS (SELECT CAST(opened_at AS DATE) AS day, count(*) AS eligible, sum(sla_breached) AS breached FROM clean
      WHERE sla_eligible = 'SIM' AND opened_at >= TIMESTAMP '2025-12-01 00:00:00' AND opened_at < TIMESTAMP '2025-12-10 00:00:00'
      GROUP BY 1),
j AS (SELECT cal.day, coalesce(eligible, 0) AS eligible, coalesce(breached, 0) AS breached FROM cal LEFT JOIN d USING (day)),
b AS (SELECT *, CASE WHEN eligible > 0 THEN (CAST(breached AS DOUBLE) / eligible) / 0.05 ELSE 0.0 END AS burn FROM j)
SELECT day, CAST(eligible AS BIGINT) AS eligible, CAST(breached AS BIGINT) AS breached, burn, burn >= 2 AS hot,
       100.0 * sum(breached) OVER () / (0.05 * sum(eligible) OVER ()) AS budget_used_pct
FROM b
