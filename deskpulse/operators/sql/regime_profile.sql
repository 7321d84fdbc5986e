WITH {{CLEAN}}, {{LABELS}},
b AS (SELECT c.*, l.regime_name FROM clean c JOIN labels l USING (ticket_id)),
a AS (SELECT regime_name, count(*) AS n,
             100.0 * count(*) FILTER (WHERE priority = '2 - Alta') / count(*) AS p2_pct,
             100.0 * count(*) FILTER (WHERE opened_by = 'Manual') / count(*) AS manual_pct,
             quantile_cont((epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0, 0.5) AS median_h,
             100.0 * count(*) FILTER (WHERE status NOT IN ('Sem Intervenção', 'Encerrado Automaticamente')) / count(*) AS human_pct
      FROM b GROUP BY regime_name)
SELECT regime_name, CAST(n AS BIGINT) AS n, 100.0 * n / sum(n) OVER () AS share_pct, p2_pct, manual_pct, median_h, human_pct FROM a
