WITH {{CLEAN}},
b AS (SELECT product, category, team, priority,
             opened_at >= TIMESTAMP '2025-01-15 00:00:00' AND opened_at < TIMESTAMP '2025-03-01 00:00:00' AS ib,
             opened_at >= TIMESTAMP '2025-03-05 00:00:00' AND opened_at < TIMESTAMP '2025-04-16 00:00:00' AS id
      FROM clean),
s AS (SELECT * FROM b WHERE ib OR id),
t AS (SELECT count(*) FILTER (WHERE id) - count(*) FILTER (WHERE ib) AS total FROM s),
p AS (SELECT 'product' AS dim, product AS value, ib, id FROM s UNION ALL SELECT 'category', category, ib, id FROM s
      UNION ALL SELECT 'team', team, ib, id FROM s UNION ALL SELECT 'priority', priority, ib, id FROM s),
c AS (SELECT dim, value, count(*) FILTER (WHERE ib) AS before_, count(*) FILTER (WHERE id) AS during FROM p WHERE value IS NOT NULL GROUP BY ALL)
SELECT dim, value, CAST(before_ AS BIGINT) AS "before", CAST(during AS BIGINT) AS during, CAST(during - before_ AS BIGINT) AS change,
       CASE WHEN total <> 0 THEN 100.0 * (during - before_) / total END AS contribution_pct
FROM c, t
