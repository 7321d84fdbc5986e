WITH {{CLEAN}},
counts AS (SELECT CAST(NULL AS VARCHAR) AS grp, team AS value, count(*) AS count FROM clean WHERE team IS NOT NULL GROUP BY team),
ranked AS (
  SELECT *, 100.0 * count / sum(count) OVER (PARTITION BY grp) AS share_pct,
         row_number() OVER (PARTITION BY grp ORDER BY count DESC, value) AS rank
  FROM counts
)
SELECT grp, value, CAST(count AS BIGINT) AS count, share_pct, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 10
