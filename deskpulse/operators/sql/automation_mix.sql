WITH {{CLEAN}}
SELECT strftime(opened_at, '%Y-%m-%d') AS period,
       CAST(count(*) FILTER (WHERE status IN ('Sem Intervenção', 'Encerrado Automaticamente')) AS BIGINT) AS auto,
       CAST(count(*) FILTER (WHERE status NOT IN ('Sem Intervenção', 'Encerrado Automaticamente')) AS BIGINT) AS human,
       100.0 * count(*) FILTER (WHERE status IN ('Sem Intervenção', 'Encerrado Automaticamente')) / count(*) AS auto_pct
FROM clean GROUP BY 1
