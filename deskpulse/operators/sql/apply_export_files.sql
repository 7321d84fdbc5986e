WITH fields AS (
  SELECT file_name, line_no,
         regexp_extract_all(';' || regexp_replace(line, '\r$', ''), ';((?:[^";]+|"[^"]*(?:"|$))*)', 1) AS f
  FROM export_lines WHERE line_no > 1
),
texts AS (
  SELECT file_name, line_no, [nullif(replace(x, '"', ''), '') FOR x IN f] AS t
  FROM fields WHERE len(f) = 19
),
typed AS (
  SELECT file_name, line_no, t[1] AS ticket_id, t[2] AS priority, t[3] AS product, t[4] AS category,
         t[5] AS subcategory, t[6] AS team, t[7] AS config_item,
         CASE WHEN length(t[8]) = 19 THEN try_cast(t[8] AS TIMESTAMP) END AS opened_at,
         CASE WHEN length(t[9]) = 19 THEN try_cast(t[9] AS TIMESTAMP) END AS resolved_at,
         CASE WHEN length(t[10]) = 19 THEN try_cast(t[10] AS TIMESTAMP) END AS closed_at,
         CASE WHEN regexp_full_match(t[11], '-?[0-9]+') THEN try_cast(t[11] AS BIGINT) END AS duration_s,
         t[12] AS close_code, t[13] AS description, t[14] AS solution, t[15] AS opened_by,
         t[16] AS parent_id, t[17] AS status, t[18] AS sla_eligible, t[19] AS sla_state
  FROM texts
),
newest AS (
  SELECT * FROM typed WHERE ticket_id IS NOT NULL AND opened_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY file_name DESC, line_no DESC) = 1
),
stored AS (
  SELECT * FROM incidents
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) = 1
),
same AS (
  SELECT ticket_id FROM (
    SELECT * EXCLUDE (file_name, line_no) FROM newest
    INTERSECT
    SELECT * EXCLUDE (loaded_at) FROM stored)
)
SELECT n.ticket_id, n.file_name, n.line_no,
       CASE WHEN n.ticket_id NOT IN (SELECT ticket_id FROM stored) THEN 'added'
            WHEN n.ticket_id IN (SELECT ticket_id FROM same) THEN 'unchanged'
            ELSE 'updated' END AS action,
       n.opened_at, n.status,
       CASE WHEN n.sla_eligible = 'NAO' THEN 'NAO_APLICAVEL'
            WHEN n.sla_state IS NOT NULL THEN n.sla_state
            WHEN n.duration_s > 3600 * (CASE n.priority
                 WHEN '1 - Crítica' THEN 4 WHEN '2 - Alta' THEN 4 WHEN '3 - Média' THEN 12
                 WHEN '4 - Baixa' THEN 24 WHEN '5 - Muito Baixa' THEN 96 END) THEN 'SIM'
            ELSE 'NAO' END AS sla_state
FROM newest n
