WITH per_column AS (
  SELECT 'ticket_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE ticket_id IS NULL) AS nulls, count(DISTINCT ticket_id) AS distinct_values FROM incidents
  UNION ALL SELECT 'priority' AS column_name, count(*) AS rows, count(*) FILTER (WHERE priority IS NULL) AS nulls, count(DISTINCT priority) AS distinct_values FROM incidents
  UNION ALL SELECT 'product' AS column_name, count(*) AS rows, count(*) FILTER (WHERE product IS NULL) AS nulls, count(DISTINCT product) AS distinct_values FROM incidents
  UNION ALL SELECT 'category' AS column_name, count(*) AS rows, count(*) FILTER (WHERE category IS NULL) AS nulls, count(DISTINCT category) AS distinct_values FROM incidents
  UNION ALL SELECT 'subcategory' AS column_name, count(*) AS rows, count(*) FILTER (WHERE subcategory IS NULL) AS nulls, count(DISTINCT subcategory) AS distinct_values FROM incidents
  UNION ALL SELECT 'team' AS column_name, count(*) AS rows, count(*) FILTER (WHERE team IS NULL) AS nulls, count(DISTINCT team) AS distinct_values FROM incidents
  UNION ALL SELECT 'config_item' AS column_name, count(*) AS rows, count(*) FILTER (WHERE config_item IS NULL) AS nulls, count(DISTINCT config_item) AS distinct_values FROM incidents
  UNION ALL SELECT 'opened_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE opened_at IS NULL) AS nulls, count(DISTINCT opened_at) AS distinct_values FROM incidents
  UNION ALL SELECT 'resolved_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE resolved_at IS NULL) AS nulls, count(DISTINCT resolved_at) AS distinct_values FROM incidents
  UNION ALL SELECT 'closed_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE closed_at IS NULL) AS nulls, count(DISTINCT closed_at) AS distinct_values FROM incidents
  UNION ALL SELECT 'duration_s' AS column_name, count(*) AS rows, count(*) FILTER (WHERE duration_s IS NULL) AS nulls, count(DISTINCT duration_s) AS distinct_values FROM incidents
  UNION ALL SELECT 'close_code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE close_code IS NULL) AS nulls, count(DISTINCT close_code) AS distinct_values FROM incidents
  UNION ALL SELECT 'description' AS column_name, count(*) AS rows, count(*) FILTER (WHERE description IS NULL) AS nulls, count(DISTINCT description) AS distinct_values FROM incidents
  UNION ALL SELECT 'solution' AS column_name, count(*) AS rows, count(*) FILTER (WHERE solution IS NULL) AS nulls, count(DISTINCT solution) AS distinct_values FROM incidents
  UNION ALL SELECT 'opened_by' AS column_name, count(*) AS rows, count(*) FILTER (WHERE opened_by IS NULL) AS nulls, count(DISTINCT opened_by) AS distinct_values FROM incidents
  UNION ALL SELECT 'parent_id' AS column_name, count(*) AS rows, count(*) FILTER (WHERE parent_id IS NULL) AS nulls, count(DISTINCT parent_id) AS distinct_values FROM incidents
  UNION ALL SELECT 'status' AS column_name, count(*) AS rows, count(*) FILTER (WHERE status IS NULL) AS nulls, count(DISTINCT status) AS distinct_values FROM incidents
  UNION ALL SELECT 'sla_eligible' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sla_eligible IS NULL) AS nulls, count(DISTINCT sla_eligible) AS distinct_values FROM incidents
  UNION ALL SELECT 'sla_state' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sla_state IS NULL) AS nulls, count(DISTINCT sla_state) AS distinct_values FROM incidents
  UNION ALL SELECT 'loaded_at' AS column_name, count(*) AS rows, count(*) FILTER (WHERE loaded_at IS NULL) AS nulls, count(DISTINCT loaded_at) AS distinct_values FROM incidents
),
dups AS (SELECT (SELECT count(*) FROM incidents) - (SELECT count(*) FROM (SELECT DISTINCT * FROM incidents)) AS duplicate_rows)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(nulls AS BIGINT) AS nulls, CAST(distinct_values AS BIGINT) AS "distinct", CAST(duplicate_rows AS BIGINT) AS duplicate_rows FROM per_column, dups
