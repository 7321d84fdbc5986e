WITH {{CLEAN}}, {{GAPS}}
SELECT team, CAST(count(*) AS BIGINT) AS n,
       100.0 * count(*) FILTER (WHERE coalesce(to_next_h >= 0 AND to_next_h <= 24, false)) / count(*) AS relapse_pct
FROM gaps WHERE opened_by = 'Manual' AND has_resolution = 1 AND team IS NOT NULL
GROUP BY team HAVING count(*) >= 10
