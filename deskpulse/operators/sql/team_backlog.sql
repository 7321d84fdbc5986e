WITH {{CLEAN}},
t AS (
  SELECT team, opened_at, CASE WHEN resolved_at < opened_at THEN opened_at ELSE resolved_at END AS done_at,
         CASE priority WHEN '1 - Crítica' THEN 4 WHEN '2 - Alta' THEN 4 WHEN '3 - Média' THEN 12
                       WHEN '4 - Baixa' THEN 24 WHEN '5 - Muito Baixa' THEN 96 END AS limit_h
  FROM clean WHERE team IS NOT NULL
),
days AS (
  SELECT team, unnest(generate_series(min(date_trunc('day', opened_at)), (SELECT max(opened_at) FROM t), INTERVAL 1 DAY)) AS d
  FROM t GROUP BY team
)
SELECT days.team, CAST(d AS DATE) AS day,
       count(*) FILTER (opened_at >= d) AS opened,
       count(*) FILTER (done_at >= d AND done_at < d + INTERVAL 1 DAY) AS resolved,
       count(*) FILTER (done_at IS NULL OR done_at >= d + INTERVAL 1 DAY) AS open_end,
       count(*) FILTER ((done_at IS NULL OR done_at >= d + INTERVAL 1 DAY)
                        AND d + INTERVAL 1 DAY > opened_at + to_hours(limit_h)) AS overdue
FROM days JOIN t ON t.team = days.team AND t.opened_at < d + INTERVAL 1 DAY
GROUP BY 1, 2
