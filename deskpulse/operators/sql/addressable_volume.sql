WITH {{CLEAN}}, {{LABELS}},
b AS (SELECT c.has_parent FROM clean c JOIN labels l USING (ticket_id) WHERE l.theme_cluster IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS total, CAST(0 AS BIGINT) AS saturation,
       CAST(count(*) FILTER (WHERE has_parent = 1) AS BIGINT) AS children, CAST(0 AS BIGINT) AS overlap,
       CAST(count(*) - count(*) FILTER (WHERE has_parent = 1) AS BIGINT) AS addressable
FROM b
