WITH {{CLEAN}},
counts AS (SELECT product AS value, CAST(date_trunc('month', opened_at) AS DATE) AS month, count(*) AS tickets
           FROM clean WHERE product IS NOT NULL GROUP BY ALL),
months AS (SELECT month, row_number() OVER (ORDER BY month DESC) AS idx FROM (SELECT DISTINCT month FROM counts) ORDER BY month DESC LIMIT 8),
topv AS (SELECT value FROM counts GROUP BY value ORDER BY sum(tickets) DESC, value LIMIT 6),
grid AS (SELECT value, month, idx FROM topv CROSS JOIN months),
f AS (SELECT g.value, g.month, g.idx, coalesce(c.tickets, 0) AS tickets FROM grid g LEFT JOIN counts c USING (value, month)),
p AS (SELECT value, round(avg(tickets) FILTER (WHERE idx > 1 AND idx <= 4), 1) AS prior FROM f GROUP BY value)
SELECT value, month, CAST(tickets AS BIGINT) AS tickets,
       CASE WHEN idx = 1 THEN prior END AS prior_mean,
       CASE WHEN idx = 1 AND prior <> 0 THEN 100.0 * (tickets - prior) / prior END AS change_pct
FROM f JOIN p USING (value)
