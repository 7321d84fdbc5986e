WITH {{CLEAN}},
counts AS (SELECT CAST(opened_at AS DATE) AS day, CASE WHEN hour(opened_at) >= 18 THEN 'Noite' WHEN hour(opened_at) >= 12 THEN 'Tarde' WHEN hour(opened_at) >= 6 THEN 'Manhã' ELSE 'Madrugada' END AS shift, count(*) AS tickets FROM clean GROUP BY ALL),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM counts),
grid AS (SELECT CAST(d.day AS DATE) AS day, s.shift FROM (SELECT unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day FROM span) d
         CROSS JOIN (VALUES ('Madrugada'), ('Manhã'), ('Tarde'), ('Noite')) s(shift)),
dense AS (SELECT g.day, g.shift, CAST(coalesce(c.tickets, 0) AS BIGINT) AS tickets FROM grid g LEFT JOIN counts c USING (day, shift))
SELECT day, shift, tickets, lag(tickets, 1) OVER w AS lag_1, lag(tickets, 7) OVER w AS lag_7, lag(tickets, 14) OVER w AS lag_14,
       avg(tickets) OVER (PARTITION BY shift ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
       avg(tickets) OVER (PARTITION BY shift ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS mean_14
FROM dense WINDOW w AS (PARTITION BY shift ORDER BY day)
