WITH {{CLEAN}},
base AS (
  SELECT 'raw' AS scale, CAST(duration_s AS DOUBLE) AS x FROM clean WHERE duration_s >= 0
  UNION ALL SELECT 'log', ln(1 + CAST(duration_s AS DOUBLE)) FROM clean WHERE duration_s >= 0
),
r AS (SELECT scale, min(x) AS mn, max(x) AS mx FROM base GROUP BY scale),
b AS (
  SELECT base.scale, CASE WHEN mx - mn > 0
           THEN least(CAST(floor((x - mn) / ((mx - mn) / 50.0)) AS INTEGER) + 1, 50) ELSE 50 END AS bin
  FROM base JOIN r USING (scale)
),
cnt AS (SELECT scale, bin, count(*) AS c FROM b GROUP BY ALL),
grid AS (SELECT scale, mn, mx, CAST(unnest(range(1, 51)) AS INTEGER) AS bin FROM r)
SELECT scale, bin, mn + (bin - 1) * ((mx - mn) / 50.0) AS lo, mn + bin * ((mx - mn) / 50.0) AS hi,
       CAST(coalesce(c, 0) AS BIGINT) AS count
FROM grid LEFT JOIN cnt USING (scale, bin)
