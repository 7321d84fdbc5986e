WITH {{CLEAN}}, recent AS (
  SELECT priority, category, (epoch_us(resolved_at) - epoch_us(opened_at)) / 3600000000.0 AS hours,
         CASE priority WHEN '1 - Crítica' THEN 4 WHEN '2 - Alta' THEN 4 WHEN '3 - Média' THEN 12
              WHEN '4 - Baixa' THEN 24 WHEN '5 - Muito Baixa' THEN 96 END AS lim
  FROM clean
  WHERE status IN ('Encerrado', 'Encerrado Automaticamente')
    AND resolved_at >= TIMESTAMP '2025-11-10 00:00:00' AND resolved_at < TIMESTAMP '2025-12-10 00:00:00'
),
kept AS (SELECT * FROM recent WHERE hours > 0 AND hours <= 720)
SELECT priority, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) FILTER (WHERE hours <= lim) / count(*) AS within_pct,
       100.0 * count(*) FILTER (WHERE hours > lim AND hours <= 2 * lim) / count(*) AS double_pct,
       100.0 * (count(*) - count(*) FILTER (WHERE hours <= lim) - count(*) FILTER (WHERE hours > lim AND hours <= 2 * lim)) / count(*) AS beyond_pct
FROM kept WHERE lim IS NOT NULL GROUP BY priority
