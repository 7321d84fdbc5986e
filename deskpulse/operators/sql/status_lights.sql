WITH {{CLEAN}}, {{THEMED}},
breach AS (SELECT theme_cluster, count(*) AS eligible, count(*) FILTER (WHERE sla_state = 'SIM') AS breached,
       100.0 * count(*) FILTER (WHERE sla_state = 'SIM') / count(*) AS breach_pct
FROM themed WHERE sla_eligible = 'SIM' GROUP BY theme_cluster HAVING count(*) >= 10),
done AS (SELECT priority, category, resolved_at, (epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0 AS hours FROM clean
         WHERE status IN ('Encerrado', 'Encerrado Automaticamente') AND resolved_at < TIMESTAMP '2025-12-10 00:00:00'),
kept AS (SELECT * FROM done WHERE hours > 0 AND hours <= 720),
level AS (SELECT *, lower(strip_accents(trim(priority))) AS p FROM kept WHERE resolved_at >= TIMESTAMP '2025-12-03 00:00:00'),
speed AS (SELECT CASE WHEN regexp_matches(p, '^p?\s*[1-5]') THEN 'P' || regexp_extract(p, '^p?\s*([1-5])', 1)
                      WHEN contains(p, 'critica') THEN 'P1' WHEN contains(p, 'alta') THEN 'P2' WHEN contains(p, 'media') THEN 'P3'
                      WHEN contains(p, 'muito baixa') THEN 'P5' WHEN contains(p, 'baixa') THEN 'P4' END AS item, avg(hours) AS v
          FROM level GROUP BY 1),
effort AS (SELECT category, sum(hours) AS v FROM kept WHERE resolved_at >= TIMESTAMP '2025-11-10 00:00:00'
           GROUP BY category ORDER BY v DESC, category LIMIT 10)
SELECT 'theme_breach' AS indicator, CAST(theme_cluster AS VARCHAR) AS item, breach_pct AS value,
       CASE WHEN breach_pct < 5 THEN 'green' WHEN breach_pct < 10 THEN 'yellow' ELSE 'red' END AS light FROM breach
UNION ALL SELECT 'resolution_hours', item, v, CASE WHEN v <= 38.4 THEN 'green' WHEN v <= 48 THEN 'yellow' ELSE 'red' END
FROM speed WHERE item IS NOT NULL
UNION ALL SELECT 'category_hours', category, v,
       CASE WHEN v < (SELECT max(v) FROM effort) / 3 THEN 'green' WHEN v < (SELECT max(v) FROM effort) * 2 / 3 THEN 'yellow' ELSE 'red' END FROM effort
