WITH {{CLEAN}},
b AS (SELECT hour(opened_at) AS h, isodow(opened_at) - 1 AS wd, month(opened_at) AS m, year(opened_at) AS y FROM clean),
cells AS (
  SELECT 'hour' AS grain, h AS a, CAST(NULL AS INTEGER) AS b, count(*) AS tickets FROM b GROUP BY h
  UNION ALL SELECT 'weekday', wd, NULL, count(*) FROM b GROUP BY wd
  UNION ALL SELECT 'weekday_hour', wd, h, count(*) FROM b GROUP BY wd, h
  UNION ALL SELECT 'year_month', y, m, count(*) FROM b GROUP BY y, m
  UNION ALL SELECT 'month_weekday', m, wd, count(*) FROM b GROUP BY m, wd
)
SELECT grain, CAST(a AS INTEGER) AS a, CAST(b AS INTEGER) AS b, CAST(tickets AS BIGINT) AS tickets,
       row_number() OVER (PARTITION BY grain ORDER BY tickets DESC, a, b NULLS FIRST) = 1 AS is_peak
FROM cells
