WITH {{CLEAN}}, {{LABELS}},
b AS (SELECT c.*, l.theme_cluster FROM clean c JOIN labels l USING (ticket_id) WHERE l.theme_cluster IS NOT NULL)
SELECT theme_cluster, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) FILTER (WHERE priority = '2 - Alta') / count(*) AS p2_pct,
       100.0 * count(*) FILTER (WHERE has_parent = 1) / count(*) AS parent_pct,
       quantile_cont((epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0, 0.5) AS median_h,
       CAST(count(*) FILTER (WHERE sla_eligible = 'SIM') AS BIGINT) AS eligible,
       count(*) * quantile_cont((epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0, 0.5) AS est_hours, false AS saturation
FROM b GROUP BY theme_cluster
