WITH {{CLEAN}}, {{THEMED}}
SELECT theme_cluster, count(*) AS eligible, count(*) FILTER (WHERE sla_state = 'SIM') AS breached,
       100.0 * count(*) FILTER (WHERE sla_state = 'SIM') / count(*) AS breach_pct
FROM themed WHERE sla_eligible = 'SIM' GROUP BY theme_cluster HAVING count(*) >= 10
