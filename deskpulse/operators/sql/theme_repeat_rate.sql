WITH {{CLEAN}}, {{LABELS}},
b AS (SELECT c.ticket_id, c.config_item, c.opened_at, l.theme_cluster FROM clean c JOIN labels l USING (ticket_id)
      WHERE l.theme_cluster IS NOT NULL AND trim(c.config_item) <> 'SEM_IC'),
g AS (SELECT theme_cluster,
             coalesce((epoch_us(opened_at) - epoch_us(lag(opened_at) OVER (PARTITION BY config_item, theme_cluster ORDER BY opened_at, ticket_id))) / 3600000000.0 <= 168, false) AS rep
      FROM b)
SELECT theme_cluster, CAST(count(*) AS BIGINT) AS n, 100.0 * count(*) FILTER (WHERE rep) / count(*) AS repeat_pct
FROM g GROUP BY theme_cluster HAVING count(*) >= 10
