WITH {{CLEAN}}, base AS (SELECT priority, CAST(duration_s AS DOUBLE) AS x, duration_s FROM clean WHERE duration_s IS NOT NULL)
SELECT priority, count(*) AS n, avg(x) AS mean, CASE WHEN count(*) > 1 THEN stddev_samp(x) END AS stddev,
       min(duration_s) AS min, max(duration_s) AS max, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99
FROM base WHERE priority IS NOT NULL GROUP BY priority
UNION ALL
SELECT NULL, count(*), avg(x), CASE WHEN count(*) > 1 THEN stddev_samp(x) END, min(duration_s), max(duration_s), quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.9) AS p90, quantile_cont(x, 0.95) AS p95, quantile_cont(x, 0.99) AS p99
FROM base
