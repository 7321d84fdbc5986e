WITH {{CLEAN}},
b AS (SELECT team AS value, CAST(opened_at AS DATE) AS day FROM clean WHERE opened_at < TIMESTAMP '2025-12-10 00:00:00' AND team IS NOT NULL),
a AS (SELECT value, count(*) FILTER (WHERE day = DATE '2025-12-09') AS today,
             count(*) FILTER (WHERE day < DATE '2025-12-09') AS before_,
             count(DISTINCT day) FILTER (WHERE day < DATE '2025-12-09') AS days FROM b GROUP BY value),
n AS (SELECT value, today, coalesce(CAST(before_ AS DOUBLE) / nullif(days, 0), 0.0) AS normal FROM a),
d AS (SELECT *, CASE WHEN normal <> 0 THEN 100.0 * (today - normal) / normal END AS delta_pct FROM n)
SELECT value, CAST(today AS BIGINT) AS today, normal, delta_pct,
       CASE WHEN today - normal <= 0 THEN 'green' WHEN today - normal < 1 OR coalesce(delta_pct <= 25, false) THEN 'yellow' ELSE 'red' END AS light,
       coalesce(delta_pct > 50, false) AND today >= 3 AS emerging
FROM d
