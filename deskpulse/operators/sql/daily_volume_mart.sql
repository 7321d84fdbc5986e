WITH {{CLEAN}}
SELECT CAST(opened_at AS DATE) AS day, CAST(count(*) AS INTEGER) AS opened,
       CAST(count(*) FILTER (WHERE status IN ('Encerrado', 'Encerrado Automaticamente')) AS INTEGER) AS closed,
       CAST(sum(sla_breached) AS INTEGER) AS breaches,
       CAST(CASE WHEN count(*) <> 0 THEN sign(sum(sla_breached)) * ((abs(sum(sla_breached)) * 20000 + count(*)) // (2 * count(*))) / 100.0 END AS DECIMAL(8,2)) AS breach_pct
FROM clean GROUP BY 1
