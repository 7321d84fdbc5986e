WITH {{CLEAN}},
counts AS (SELECT config_item AS value, count(*) AS count FROM clean WHERE config_item IS NOT NULL GROUP BY config_item),
ordered AS (
  SELECT value, count, row_number() OVER (ORDER BY count DESC, value) AS rank,
         100.0 * sum(count) OVER (ORDER BY count DESC, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / sum(count) OVER () AS cum_pct
  FROM counts
),
items AS (SELECT CAST(count(*) FILTER (WHERE cum_pct < 80) + 1 AS INTEGER) AS items_for_80 FROM ordered)
SELECT value, CAST(rank AS INTEGER) AS rank, CAST(count AS BIGINT) AS count, cum_pct, items_for_80
FROM ordered, items WHERE rank <= 15
