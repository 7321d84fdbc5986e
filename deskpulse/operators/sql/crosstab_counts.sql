WITH {{CLEAN}},
base AS (SELECT team AS row_value, priority AS col_value FROM clean WHERE team IS NOT NULL AND priority IS NOT NULL),
counts AS (SELECT row_value, col_value, count(*) AS c FROM base GROUP BY ALL),
rows_ AS (SELECT row_value, sum(c) AS total FROM counts GROUP BY row_value),
cols AS (SELECT DISTINCT col_value FROM counts)
SELECT r.row_value, k.col_value, CAST(coalesce(c.c, 0) AS BIGINT) AS count, 100.0 * coalesce(c.c, 0) / r.total AS row_pct
FROM rows_ r CROSS JOIN cols k LEFT JOIN counts c ON c.row_value = r.row_value AND c.col_value = k.col_value
