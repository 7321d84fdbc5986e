WITH {{CLEAN}},
b AS (SELECT team AS value, opened_at >= TIMESTAMP '2025-12-03 00:00:00' AS recent FROM clean
      WHERE opened_at >= TIMESTAMP '2025-11-12 00:00:00' AND opened_at < TIMESTAMP '2025-12-10 00:00:00' AND team IS NOT NULL),
a AS (SELECT value, count(*) FILTER (WHERE recent) / 7.0 AS recent, count(*) FILTER (WHERE NOT recent) / 21.0 AS base FROM b GROUP BY value)
SELECT value, recent, base, CASE WHEN base <> 0 THEN 100.0 * (recent - base) / base END AS growth_pct FROM a
