WITH {{CLEAN}},
recent AS (SELECT config_item, CAST(opened_at AS DATE) AS day FROM clean
           WHERE trim(config_item) <> 'SEM_IC' AND opened_at >= TIMESTAMP '2025-11-26 00:00:00' AND opened_at < TIMESTAMP '2025-12-10 00:00:00'),
top AS (SELECT config_item FROM recent GROUP BY config_item ORDER BY count(*) DESC, config_item LIMIT 8),
days AS (SELECT CAST(unnest(range(DATE '2025-11-26', DATE '2025-12-10', INTERVAL 1 DAY)) AS DATE) AS day),
counts AS (SELECT config_item, day, count(*) AS c FROM recent GROUP BY ALL)
SELECT t.config_item, d.day, CAST(coalesce(c.c, 0) AS BIGINT) AS tickets
FROM top t CROSS JOIN days d LEFT JOIN counts c ON c.config_item = t.config_item AND c.day = d.day
