WITH {{CLEAN}}, {{GAPS}},
b AS (SELECT CAST(date_trunc('week', opened_at) AS DATE) AS week, coalesce(gap_prev_h <= 168, false) AS rep,
             opened_by = 'Manual' AS human FROM gaps
      WHERE opened_at >= TIMESTAMP '2025-09-17 00:00:00' AND opened_at < TIMESTAMP '2025-12-10 00:00:00')
SELECT week, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) FILTER (WHERE rep) / count(*) AS repeat_pct,
       CAST(count(*) FILTER (WHERE human) AS BIGINT) AS human_n,
       CASE WHEN count(*) FILTER (WHERE human) > 0 THEN 100.0 * count(*) FILTER (WHERE rep AND human) / count(*) FILTER (WHERE human) END AS human_repeat_pct
FROM b GROUP BY week
