WITH {{CLEAN}}
SELECT priority, CAST(opened_at AS DATE) AS day, CAST(count(*) AS INTEGER) AS tickets,
       CAST(sum(sla_breached) AS INTEGER) AS breaches,
       CAST(CASE WHEN count(*) <> 0 THEN sign(sum(sla_breached)) * ((abs(sum(sla_breached)) * 20000 + count(*)) // (2 * count(*))) / 100.0 END AS DECIMAL(8,2)) AS breach_pct
FROM clean WHERE priority IS NOT NULL GROUP BY 1, 2
