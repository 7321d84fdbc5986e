WITH {{CLEAN}}, counts AS (SELECT CAST(opened_at AS DATE) AS day, count(*) AS tickets,
                  count(*) FILTER (WHERE coalesce(contains(lower(description), 'application monitoring'), false)) AS alerts
           FROM clean GROUP BY 1),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM counts),
dense AS (SELECT 'all' AS series, CAST(g.day AS DATE) AS day, CAST(NULL AS VARCHAR) AS shift,
                 CAST(coalesce(c.tickets, 0) AS BIGINT) AS tickets,
                 coalesce(CAST(c.alerts AS DOUBLE) / c.tickets, 0.0) AS alert_share
          FROM (SELECT unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day FROM span) g
          LEFT JOIN counts c ON c.day = CAST(g.day AS DATE))
SELECT * FROM dense
