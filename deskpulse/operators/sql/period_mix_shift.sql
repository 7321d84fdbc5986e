WITH {{CLEAN}}, b AS (SELECT product AS value,
             opened_at >= TIMESTAMP '2025-01-15 00:00:00' AND opened_at < TIMESTAMP '2025-03-01 00:00:00' AS ib,
             opened_at >= TIMESTAMP '2025-03-05 00:00:00' AND opened_at < TIMESTAMP '2025-04-16 00:00:00' AS id,
             opened_at >= TIMESTAMP '2025-04-20 00:00:00' AND opened_at < TIMESTAMP '2025-06-01 00:00:00' AS ia
      FROM clean),
t AS (SELECT count(*) FILTER (WHERE ib) AS tb, count(*) FILTER (WHERE id) AS td, count(*) FILTER (WHERE ia) AS ta FROM b),
c AS (SELECT value, count(*) FILTER (WHERE ib) AS cb, count(*) FILTER (WHERE id) AS cd, count(*) FILTER (WHERE ia) AS ca
      FROM b WHERE (ib OR id OR ia) AND value IS NOT NULL GROUP BY value),
s AS (SELECT value, coalesce(100.0 * cb / nullif(tb, 0), 0.0) AS share_before, coalesce(100.0 * cd / nullif(td, 0), 0.0) AS share_during,
             coalesce(100.0 * ca / nullif(ta, 0), 0.0) AS share_after FROM c, t)
SELECT value, share_before, share_during, share_after, share_during - share_before AS change_pts
FROM s ORDER BY abs(share_during - share_before) DESC, value LIMIT 15
