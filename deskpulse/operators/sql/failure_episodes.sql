WITH {{CLEAN}}, {{GAPS}}, starts AS (SELECT config_item, opened_at, ticket_id FROM gaps WHERE gap_prev_h IS NULL OR gap_prev_h > 0.5),
between_ AS (SELECT config_item,
               (epoch_us(opened_at) - epoch_us(lag(opened_at) OVER (PARTITION BY config_item ORDER BY opened_at, ticket_id))) / 3600000000.0 AS d
             FROM starts),
eps AS (SELECT config_item, count(*) AS episodes, quantile_cont(d, 0.5) AS mtbf_h FROM between_ GROUP BY config_item)
SELECT config_item, CAST(episodes AS BIGINT) AS episodes, mtbf_h,
       CAST(row_number() OVER (ORDER BY mtbf_h NULLS LAST, config_item) AS INTEGER) AS rank
FROM eps WHERE episodes >= 3 ORDER BY mtbf_h NULLS LAST, config_item LIMIT 10
