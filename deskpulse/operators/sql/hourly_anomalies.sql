WITH {{CLEAN}},
hours AS (SELECT CAST(unnest(range(0, 24)) AS INTEGER) AS hour),
o AS (SELECT hour(opened_at) AS hour, count(*) AS n FROM clean
      WHERE opened_at >= TIMESTAMP '2025-12-09 00:00:00' AND opened_at < TIMESTAMP '2025-12-10 00:00:00' GROUP BY 1),
j AS (SELECT hour, CAST(coalesce(n, 0) AS BIGINT) AS tickets FROM hours LEFT JOIN o USING (hour)),
t AS (SELECT hour, tickets, avg(tickets) OVER () + 2.0 * stddev_samp(tickets) OVER () AS threshold FROM j)
SELECT hour, tickets, threshold FROM t WHERE tickets > threshold
