WITH {{CLEAN}},
base AS (SELECT priority, (epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0 AS hours FROM clean WHERE status IN ('Encerrado', 'Encerrado Automaticamente')),
kept AS (SELECT * FROM base WHERE hours > 0),
agg AS (
  SELECT priority, count(*) FILTER (WHERE hours <= 720) AS n, avg(hours) FILTER (WHERE hours <= 720) AS mean_h, quantile_cont(hours, 0.5) FILTER (WHERE hours <= 720) AS p50_h, quantile_cont(hours, 0.9) FILTER (WHERE hours <= 720) AS p90_h, count(*) FILTER (WHERE hours > 720) AS outliers FROM kept WHERE priority IS NOT NULL GROUP BY priority
  UNION ALL SELECT NULL, count(*) FILTER (WHERE hours <= 720) AS n, avg(hours) FILTER (WHERE hours <= 720) AS mean_h, quantile_cont(hours, 0.5) FILTER (WHERE hours <= 720) AS p50_h, quantile_cont(hours, 0.9) FILTER (WHERE hours <= 720) AS p90_h, count(*) FILTER (WHERE hours > 720) AS outliers FROM kept
)
SELECT priority, CAST(n AS BIGINT) AS n, mean_h, p50_h, p90_h, CAST(outliers AS BIGINT) AS outliers, mean_h <= 48 AS within_target FROM agg
