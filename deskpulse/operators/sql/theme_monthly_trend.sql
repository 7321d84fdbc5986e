WITH {{CLEAN}}, {{THEMED}},
n AS (SELECT theme_cluster, CAST(date_trunc('month', opened_at) AS DATE) AS month, count(*) AS c FROM themed GROUP BY ALL),
m AS (SELECT month, row_number() OVER (ORDER BY month DESC) AS k FROM (SELECT DISTINCT month FROM n) ORDER BY month DESC LIMIT 8),
f AS (SELECT t.theme_cluster, m.month, m.k, coalesce(n.c, 0) AS tickets
      FROM (SELECT DISTINCT theme_cluster FROM n) t CROSS JOIN m LEFT JOIN n ON n.theme_cluster = t.theme_cluster AND n.month = m.month),
p AS (SELECT theme_cluster, round(avg(tickets), 1) AS prior FROM f WHERE k BETWEEN 2 AND 4 GROUP BY theme_cluster HAVING count(*) = 3)
SELECT f.theme_cluster, f.month, CAST(f.tickets AS BIGINT) AS tickets, p.prior AS prior_mean,
       CASE WHEN p.prior <> 0 THEN 100.0 * (f.tickets - p.prior) / p.prior END AS change_pct
FROM f LEFT JOIN p ON p.theme_cluster = f.theme_cluster AND f.k = 1
