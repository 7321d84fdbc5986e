WITH {{CLEAN}}, {{GAPS}},
recent AS (SELECT g.*, coalesce(g.to_next_h >= 0 AND g.to_next_h <= 24, false) AS relapse FROM gaps g
           WHERE opened_at >= TIMESTAMP '2025-11-10 00:00:00' AND opened_at < TIMESTAMP '2025-12-10 00:00:00'),
top AS (SELECT config_item, count(*) AS tickets, count(DISTINCT CAST(opened_at AS DATE)) AS days,
               count(*) FILTER (WHERE relapse) AS relapses
        FROM recent GROUP BY config_item ORDER BY tickets DESC, config_item LIMIT 10),
scoped AS (SELECT r.* FROM recent r JOIN top USING (config_item)),
prod AS (SELECT config_item, arg_min(product, (-c, product)) AS top_product FROM
           (SELECT config_item, product, count(*) AS c FROM scoped WHERE product IS NOT NULL GROUP BY ALL) GROUP BY config_item),
team_ AS (SELECT config_item, arg_min(team, (-c, team)) AS top_team FROM
           (SELECT config_item, team, count(*) AS c FROM scoped WHERE team IS NOT NULL GROUP BY ALL) GROUP BY config_item),
wg AS (SELECT config_item, opened_at, ticket_id,
              (epoch_us(opened_at) - epoch_us(lag(opened_at) OVER (PARTITION BY config_item ORDER BY opened_at, ticket_id))) / 3600000000.0 AS gap_prev_h
       FROM scoped),
starts AS (SELECT config_item, opened_at, ticket_id FROM wg WHERE gap_prev_h IS NULL OR gap_prev_h > 0.5),
between_ AS (SELECT config_item,
               (epoch_us(opened_at) - epoch_us(lag(opened_at) OVER (PARTITION BY config_item ORDER BY opened_at, ticket_id))) / 3600000000.0 AS d
             FROM starts),
eps AS (SELECT config_item, count(*) AS episodes, quantile_cont(d, 0.5) AS mtbf_h FROM between_ GROUP BY config_item)
SELECT config_item, CAST(tickets AS BIGINT) AS tickets, CAST(days AS BIGINT) AS days, CAST(relapses AS BIGINT) AS relapses,
       top_product, top_team, CASE WHEN episodes >= 2 THEN mtbf_h END AS mtbf_h
FROM top LEFT JOIN prod USING (config_item) LEFT JOIN team_ USING (config_item) LEFT JOIN eps USING (config_item)
