WITH {{CLEAN}},
t AS (SELECT opened_at, source_resolved_at AS res FROM clean
      WHERE opened_at >= TIMESTAMP '2025-12-09 00:00:00' AND opened_at < TIMESTAMP '2025-12-10 00:00:00'),
hours AS (SELECT CAST(unnest(range(0, 24)) AS INTEGER) AS hour),
o AS (SELECT hour(opened_at) AS hour, count(*) AS n FROM t GROUP BY 1),
r AS (SELECT greatest(0, CAST(floor((epoch_us(res) - epoch_us(TIMESTAMP '2025-12-09 00:00:00')) / 3600000000.0) AS INTEGER)) AS hour,
             count(*) AS n FROM t WHERE res < TIMESTAMP '2025-12-10 00:00:00' GROUP BY 1),
c AS (SELECT count(*) FILTER (WHERE res IS NULL OR res >= TIMESTAMP '2025-12-10 00:00:00') AS carried FROM t),
j AS (SELECT hours.hour, coalesce(o.n, 0) AS o, coalesce(r.n, 0) AS r FROM hours LEFT JOIN o USING (hour) LEFT JOIN r USING (hour))
SELECT hour, CAST(sum(o) OVER w AS BIGINT) AS opened_cum, CAST(sum(r) OVER w AS BIGINT) AS resolved_cum,
       CAST(sum(o) OVER w - sum(r) OVER w AS BIGINT) AS queue,
       row_number() OVER (ORDER BY o DESC, hour) = 1 AS is_peak, CAST(carried AS BIGINT) AS carried
FROM j, c
WINDOW w AS (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
