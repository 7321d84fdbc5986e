WITH {{CLEAN}},
e AS (SELECT CAST(date_trunc('month', opened_at) AS DATE) AS month, sla_breached FROM clean WHERE sla_eligible = 'SIM'),
m AS (SELECT month, count(*) AS eligible, sum(sla_breached) AS breached,
             100.0 * (count(*) - sum(sla_breached)) / count(*) AS compliance_pct FROM e GROUP BY month),
o AS (SELECT CAST(NULL AS DATE) AS month, count(*) AS eligible, sum(sla_breached) AS breached,
             100.0 * (count(*) - sum(sla_breached)) / count(*) AS compliance_pct FROM e)
SELECT m.month, CAST(m.eligible AS BIGINT) AS eligible, CAST(m.breached AS BIGINT) AS breached, m.compliance_pct,
       m.compliance_pct - p.compliance_pct AS change_pts
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 MONTH
UNION ALL SELECT month, CAST(eligible AS BIGINT), CAST(breached AS BIGINT), compliance_pct, CAST(NULL AS DOUBLE) FROM o
