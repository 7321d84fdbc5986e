WITH {{LATEST_SCORES}},
s AS (SELECT ticket_id, probability, actual FROM latest_scores WHERE actual IS NOT NULL),
o AS (SELECT ticket_id, row_number() OVER w AS k, sum(actual) OVER w AS caught, count(*) OVER () AS n, sum(actual) OVER () AS pos
      FROM s WINDOW w AS (ORDER BY probability DESC, ticket_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
c AS (SELECT CAST(k AS BIGINT) AS k, ticket_id, 100.0 * k / n AS reviewed_pct,
             CASE WHEN pos > 0 THEN 100.0 * caught / pos END AS caught_pct FROM o),
f AS (SELECT min(k) FILTER (WHERE caught_pct >= 80) AS k80 FROM c)
SELECT k, ticket_id, reviewed_pct, caught_pct, coalesce(k = k80, false) AS first_80 FROM c, f
