WITH {{CLEAN}}
SELECT team, CAST(opened_at AS DATE) AS day, CAST(count(*) AS INTEGER) AS tickets,
       CAST(sum(sla_breached) AS INTEGER) AS breaches,
       CAST(CASE WHEN count(*) <> 0 THEN sign(sum(sla_breached)) * ((abs(sum(sla_breached)) * 20000 + count(*)) // (2 * count(*))) / 100.0 END AS DECIMAL(8,2)) AS breach_pct,
       CAST(CASE WHEN count(duration_s) <> 0 THEN sign(sum(duration_s)) * ((abs(sum(duration_s)) * 200 + count(duration_s)) // (2 * count(duration_s))) / 100.0 END AS DECIMAL(18,2)) AS mean_duration_s
FROM clean WHERE team IS NOT NULL GROUP BY 1, 2
