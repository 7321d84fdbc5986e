WITH {{CLEAN}}, f AS (
  SELECT duration_s, hour(opened_at) AS hour, isodow(opened_at) - 1 AS weekday, month(opened_at) AS month,
         CASE WHEN regexp_matches(priority, '^[0-9]') THEN CAST(substr(priority, 1, 1) AS INTEGER) END AS priority_no,
         has_parent, sla_breached FROM clean
)
SELECT 'duration_s' AS var_a, 'duration_s' AS var_b, CAST(count(*) FILTER (WHERE duration_s IS NOT NULL AND duration_s IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND duration_s IS NOT NULL) > 0 AND var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND duration_s IS NOT NULL) > 0 THEN 1.0 END AS r FROM f
UNION ALL SELECT 'duration_s' AS var_a, 'hour' AS var_b, CAST(count(*) FILTER (WHERE duration_s IS NOT NULL AND hour IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND hour IS NOT NULL) > 0 AND var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND hour IS NOT NULL) > 0 THEN corr(CAST(duration_s AS DOUBLE), CAST(hour AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND hour IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'duration_s' AS var_a, 'weekday' AS var_b, CAST(count(*) FILTER (WHERE duration_s IS NOT NULL AND weekday IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND weekday IS NOT NULL) > 0 AND var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND weekday IS NOT NULL) > 0 THEN corr(CAST(duration_s AS DOUBLE), CAST(weekday AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND weekday IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'duration_s' AS var_a, 'month' AS var_b, CAST(count(*) FILTER (WHERE duration_s IS NOT NULL AND month IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND month IS NOT NULL) > 0 AND var_pop(CAST(month AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND month IS NOT NULL) > 0 THEN corr(CAST(duration_s AS DOUBLE), CAST(month AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND month IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'duration_s' AS var_a, 'priority_no' AS var_b, CAST(count(*) FILTER (WHERE duration_s IS NOT NULL AND priority_no IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND priority_no IS NOT NULL) > 0 AND var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND priority_no IS NOT NULL) > 0 THEN corr(CAST(duration_s AS DOUBLE), CAST(priority_no AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND priority_no IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'duration_s' AS var_a, 'has_parent' AS var_b, CAST(count(*) FILTER (WHERE duration_s IS NOT NULL AND has_parent IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND has_parent IS NOT NULL) > 0 AND var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND has_parent IS NOT NULL) > 0 THEN corr(CAST(duration_s AS DOUBLE), CAST(has_parent AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND has_parent IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'duration_s' AS var_a, 'sla_breached' AS var_b, CAST(count(*) FILTER (WHERE duration_s IS NOT NULL AND sla_breached IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND sla_breached IS NOT NULL) > 0 AND var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND sla_breached IS NOT NULL) > 0 THEN corr(CAST(duration_s AS DOUBLE), CAST(sla_breached AS DOUBLE)) FILTER (WHERE duration_s IS NOT NULL AND sla_breached IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'hour' AS var_a, 'duration_s' AS var_b, CAST(count(*) FILTER (WHERE hour IS NOT NULL AND duration_s IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND duration_s IS NOT NULL) > 0 AND var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND duration_s IS NOT NULL) > 0 THEN corr(CAST(hour AS DOUBLE), CAST(duration_s AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND duration_s IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'hour' AS var_a, 'hour' AS var_b, CAST(count(*) FILTER (WHERE hour IS NOT NULL AND hour IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND hour IS NOT NULL) > 0 AND var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND hour IS NOT NULL) > 0 THEN 1.0 END AS r FROM f
UNION ALL SELECT 'hour' AS var_a, 'weekday' AS var_b, CAST(count(*) FILTER (WHERE hour IS NOT NULL AND weekday IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND weekday IS NOT NULL) > 0 AND var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND weekday IS NOT NULL) > 0 THEN corr(CAST(hour AS DOUBLE), CAST(weekday AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND weekday IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'hour' AS var_a, 'month' AS var_b, CAST(count(*) FILTER (WHERE hour IS NOT NULL AND month IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND month IS NOT NULL) > 0 AND var_pop(CAST(month AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND month IS NOT NULL) > 0 THEN corr(CAST(hour AS DOUBLE), CAST(month AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND month IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'hour' AS var_a, 'priority_no' AS var_b, CAST(count(*) FILTER (WHERE hour IS NOT NULL AND priority_no IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND priority_no IS NOT NULL) > 0 AND var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND priority_no IS NOT NULL) > 0 THEN corr(CAST(hour AS DOUBLE), CAST(priority_no AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND priority_no IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'hour' AS var_a, 'has_parent' AS var_b, CAST(count(*) FILTER (WHERE hour IS NOT NULL AND has_parent IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND has_parent IS NOT NULL) > 0 AND var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND has_parent IS NOT NULL) > 0 THEN corr(CAST(hour AS DOUBLE), CAST(has_parent AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND has_parent IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'hour' AS var_a, 'sla_breached' AS var_b, CAST(count(*) FILTER (WHERE hour IS NOT NULL AND sla_breached IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND sla_breached IS NOT NULL) > 0 AND var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND sla_breached IS NOT NULL) > 0 THEN corr(CAST(hour AS DOUBLE), CAST(sla_breached AS DOUBLE)) FILTER (WHERE hour IS NOT NULL AND sla_breached IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'weekday' AS var_a, 'duration_s' AS var_b, CAST(count(*) FILTER (WHERE weekday IS NOT NULL AND duration_s IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND duration_s IS NOT NULL) > 0 AND var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND duration_s IS NOT NULL) > 0 THEN corr(CAST(weekday AS DOUBLE), CAST(duration_s AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND duration_s IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'weekday' AS var_a, 'hour' AS var_b, CAST(count(*) FILTER (WHERE weekday IS NOT NULL AND hour IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND hour IS NOT NULL) > 0 AND var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND hour IS NOT NULL) > 0 THEN corr(CAST(weekday AS DOUBLE), CAST(hour AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND hour IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'weekday' AS var_a, 'weekday' AS var_b, CAST(count(*) FILTER (WHERE weekday IS NOT NULL AND weekday IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND weekday IS NOT NULL) > 0 AND var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND weekday IS NOT NULL) > 0 THEN 1.0 END AS r FROM f
UNION ALL SELECT 'weekday' AS var_a, 'month' AS var_b, CAST(count(*) FILTER (WHERE weekday IS NOT NULL AND month IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND month IS NOT NULL) > 0 AND var_pop(CAST(month AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND month IS NOT NULL) > 0 THEN corr(CAST(weekday AS DOUBLE), CAST(month AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND month IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'weekday' AS var_a, 'priority_no' AS var_b, CAST(count(*) FILTER (WHERE weekday IS NOT NULL AND priority_no IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND priority_no IS NOT NULL) > 0 AND var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND priority_no IS NOT NULL) > 0 THEN corr(CAST(weekday AS DOUBLE), CAST(priority_no AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND priority_no IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'weekday' AS var_a, 'has_parent' AS var_b, CAST(count(*) FILTER (WHERE weekday IS NOT NULL AND has_parent IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND has_parent IS NOT NULL) > 0 AND var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND has_parent IS NOT NULL) > 0 THEN corr(CAST(weekday AS DOUBLE), CAST(has_parent AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND has_parent IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'weekday' AS var_a, 'sla_breached' AS var_b, CAST(count(*) FILTER (WHERE weekday IS NOT NULL AND sla_breached IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND sla_breached IS NOT NULL) > 0 AND var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND sla_breached IS NOT NULL) > 0 THEN corr(CAST(weekday AS DOUBLE), CAST(sla_breached AS DOUBLE)) FILTER (WHERE weekday IS NOT NULL AND sla_breached IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'month' AS var_a, 'duration_s' AS var_b, CAST(count(*) FILTER (WHERE month IS NOT NULL AND duration_s IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(month AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND duration_s IS NOT NULL) > 0 AND var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND duration_s IS NOT NULL) > 0 THEN corr(CAST(month AS DOUBLE), CAST(duration_s AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND duration_s IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'month' AS var_a, 'hour' AS var_b, CAST(count(*) FILTER (WHERE month IS NOT NULL AND hour IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(month AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND hour IS NOT NULL) > 0 AND var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND hour IS NOT NULL) > 0 THEN corr(CAST(month AS DOUBLE), CAST(hour AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND hour IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'month' AS var_a, 'weekday' AS var_b, CAST(count(*) FILTER (WHERE month IS NOT NULL AND weekday IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(month AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND weekday IS NOT NULL) > 0 AND var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND weekday IS NOT NULL) > 0 THEN corr(CAST(month AS DOUBLE), CAST(weekday AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND weekday IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'month' AS var_a, 'month' AS var_b, CAST(count(*) FILTER (WHERE month IS NOT NULL AND month IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(month AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND month IS NOT NULL) > 0 AND var_pop(CAST(month AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND month IS NOT NULL) > 0 THEN 1.0 END AS r FROM f
UNION ALL SELECT 'month' AS var_a, 'priority_no' AS var_b, CAST(count(*) FILTER (WHERE month IS NOT NULL AND priority_no IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(month AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND priority_no IS NOT NULL) > 0 AND var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND priority_no IS NOT NULL) > 0 THEN corr(CAST(month AS DOUBLE), CAST(priority_no AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND priority_no IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'month' AS var_a, 'has_parent' AS var_b, CAST(count(*) FILTER (WHERE month IS NOT NULL AND has_parent IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(month AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND has_parent IS NOT NULL) > 0 AND var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND has_parent IS NOT NULL) > 0 THEN corr(CAST(month AS DOUBLE), CAST(has_parent AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND has_parent IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'month' AS var_a, 'sla_breached' AS var_b, CAST(count(*) FILTER (WHERE month IS NOT NULL AND sla_breached IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(month AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND sla_breached IS NOT NULL) > 0 AND var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND sla_breached IS NOT NULL) > 0 THEN corr(CAST(month AS DOUBLE), CAST(sla_breached AS DOUBLE)) FILTER (WHERE month IS NOT NULL AND sla_breached IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'priority_no' AS var_a, 'duration_s' AS var_b, CAST(count(*) FILTER (WHERE priority_no IS NOT NULL AND duration_s IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND duration_s IS NOT NULL) > 0 AND var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND duration_s IS NOT NULL) > 0 THEN corr(CAST(priority_no AS DOUBLE), CAST(duration_s AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND duration_s IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'priority_no' AS var_a, 'hour' AS var_b, CAST(count(*) FILTER (WHERE priority_no IS NOT NULL AND hour IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND hour IS NOT NULL) > 0 AND var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND hour IS NOT NULL) > 0 THEN corr(CAST(priority_no AS DOUBLE), CAST(hour AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND hour IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'priority_no' AS var_a, 'weekday' AS var_b, CAST(count(*) FILTER (WHERE priority_no IS NOT NULL AND weekday IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND weekday IS NOT NULL) > 0 AND var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND weekday IS NOT NULL) > 0 THEN corr(CAST(priority_no AS DOUBLE), CAST(weekday AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND weekday IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'priority_no' AS var_a, 'month' AS var_b, CAST(count(*) FILTER (WHERE priority_no IS NOT NULL AND month IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND month IS NOT NULL) > 0 AND var_pop(CAST(month AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND month IS NOT NULL) > 0 THEN corr(CAST(priority_no AS DOUBLE), CAST(month AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND month IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'priority_no' AS var_a, 'priority_no' AS var_b, CAST(count(*) FILTER (WHERE priority_no IS NOT NULL AND priority_no IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND priority_no IS NOT NULL) > 0 AND var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND priority_no IS NOT NULL) > 0 THEN 1.0 END AS r FROM f
UNION ALL SELECT 'priority_no' AS var_a, 'has_parent' AS var_b, CAST(count(*) FILTER (WHERE priority_no IS NOT NULL AND has_parent IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND has_parent IS NOT NULL) > 0 AND var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND has_parent IS NOT NULL) > 0 THEN corr(CAST(priority_no AS DOUBLE), CAST(has_parent AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND has_parent IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'priority_no' AS var_a, 'sla_breached' AS var_b, CAST(count(*) FILTER (WHERE priority_no IS NOT NULL AND sla_breached IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND sla_breached IS NOT NULL) > 0 AND var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND sla_breached IS NOT NULL) > 0 THEN corr(CAST(priority_no AS DOUBLE), CAST(sla_breached AS DOUBLE)) FILTER (WHERE priority_no IS NOT NULL AND sla_breached IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'has_parent' AS var_a, 'duration_s' AS var_b, CAST(count(*) FILTER (WHERE has_parent IS NOT NULL AND duration_s IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND duration_s IS NOT NULL) > 0 AND var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND duration_s IS NOT NULL) > 0 THEN corr(CAST(has_parent AS DOUBLE), CAST(duration_s AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND duration_s IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'has_parent' AS var_a, 'hour' AS var_b, CAST(count(*) FILTER (WHERE has_parent IS NOT NULL AND hour IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND hour IS NOT NULL) > 0 AND var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND hour IS NOT NULL) > 0 THEN corr(CAST(has_parent AS DOUBLE), CAST(hour AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND hour IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'has_parent' AS var_a, 'weekday' AS var_b, CAST(count(*) FILTER (WHERE has_parent IS NOT NULL AND weekday IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND weekday IS NOT NULL) > 0 AND var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND weekday IS NOT NULL) > 0 THEN corr(CAST(has_parent AS DOUBLE), CAST(weekday AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND weekday IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'has_parent' AS var_a, 'month' AS var_b, CAST(count(*) FILTER (WHERE has_parent IS NOT NULL AND month IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND month IS NOT NULL) > 0 AND var_pop(CAST(month AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND month IS NOT NULL) > 0 THEN corr(CAST(has_parent AS DOUBLE), CAST(month AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND month IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'has_parent' AS var_a, 'priority_no' AS var_b, CAST(count(*) FILTER (WHERE has_parent IS NOT NULL AND priority_no IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND priority_no IS NOT NULL) > 0 AND var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND priority_no IS NOT NULL) > 0 THEN corr(CAST(has_parent AS DOUBLE), CAST(priority_no AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND priority_no IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'has_parent' AS var_a, 'has_parent' AS var_b, CAST(count(*) FILTER (WHERE has_parent IS NOT NULL AND has_parent IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND has_parent IS NOT NULL) > 0 AND var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND has_parent IS NOT NULL) > 0 THEN 1.0 END AS r FROM f
UNION ALL SELECT 'has_parent' AS var_a, 'sla_breached' AS var_b, CAST(count(*) FILTER (WHERE has_parent IS NOT NULL AND sla_breached IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND sla_breached IS NOT NULL) > 0 AND var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND sla_breached IS NOT NULL) > 0 THEN corr(CAST(has_parent AS DOUBLE), CAST(sla_breached AS DOUBLE)) FILTER (WHERE has_parent IS NOT NULL AND sla_breached IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'sla_breached' AS var_a, 'duration_s' AS var_b, CAST(count(*) FILTER (WHERE sla_breached IS NOT NULL AND duration_s IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND duration_s IS NOT NULL) > 0 AND var_pop(CAST(duration_s AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND duration_s IS NOT NULL) > 0 THEN corr(CAST(sla_breached AS DOUBLE), CAST(duration_s AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND duration_s IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'sla_breached' AS var_a, 'hour' AS var_b, CAST(count(*) FILTER (WHERE sla_breached IS NOT NULL AND hour IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND hour IS NOT NULL) > 0 AND var_pop(CAST(hour AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND hour IS NOT NULL) > 0 THEN corr(CAST(sla_breached AS DOUBLE), CAST(hour AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND hour IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'sla_breached' AS var_a, 'weekday' AS var_b, CAST(count(*) FILTER (WHERE sla_breached IS NOT NULL AND weekday IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND weekday IS NOT NULL) > 0 AND var_pop(CAST(weekday AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND weekday IS NOT NULL) > 0 THEN corr(CAST(sla_breached AS DOUBLE), CAST(weekday AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND weekday IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'sla_breached' AS var_a, 'month' AS var_b, CAST(count(*) FILTER (WHERE sla_breached IS NOT NULL AND month IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND month IS NOT NULL) > 0 AND var_pop(CAST(month AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND month IS NOT NULL) > 0 THEN corr(CAST(sla_breached AS DOUBLE), CAST(month AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND month IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'sla_breached' AS var_a, 'priority_no' AS var_b, CAST(count(*) FILTER (WHERE sla_breached IS NOT NULL AND priority_no IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND priority_no IS NOT NULL) > 0 AND var_pop(CAST(priority_no AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND priority_no IS NOT NULL) > 0 THEN corr(CAST(sla_breached AS DOUBLE), CAST(priority_no AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND priority_no IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'sla_breached' AS var_a, 'has_parent' AS var_b, CAST(count(*) FILTER (WHERE sla_breached IS NOT NULL AND has_parent IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND has_parent IS NOT NULL) > 0 AND var_pop(CAST(has_parent AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND has_parent IS NOT NULL) > 0 THEN corr(CAST(sla_breached AS DOUBLE), CAST(has_parent AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND has_parent IS NOT NULL) END AS r FROM f
UNION ALL SELECT 'sla_breached' AS var_a, 'sla_breached' AS var_b, CAST(count(*) FILTER (WHERE sla_breached IS NOT NULL AND sla_breached IS NOT NULL) AS BIGINT) AS n, CASE WHEN var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND sla_breached IS NOT NULL) > 0 AND var_pop(CAST(sla_breached AS DOUBLE)) FILTER (WHERE sla_breached IS NOT NULL AND sla_breached IS NOT NULL) > 0 THEN 1.0 END AS r FROM f
