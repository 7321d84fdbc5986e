WITH {{CLEAN}}, rules AS (
  SELECT 'not_empty' AS rule, CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS failures FROM clean
  UNION ALL SELECT 'unique_key', CAST(count(*) AS BIGINT) FROM (SELECT ticket_id FROM clean GROUP BY ticket_id HAVING count(*) > 1)
  UNION ALL SELECT 'required_priority', CAST(count(*) FILTER (WHERE priority IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_product', CAST(count(*) FILTER (WHERE product IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_category', CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_subcategory', CAST(count(*) FILTER (WHERE subcategory IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_team', CAST(count(*) FILTER (WHERE team IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_config_item', CAST(count(*) FILTER (WHERE config_item IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_opened_at', CAST(count(*) FILTER (WHERE opened_at IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_resolved_at', CAST(count(*) FILTER (WHERE resolved_at IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_closed_at', CAST(count(*) FILTER (WHERE closed_at IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_duration_s', CAST(count(*) FILTER (WHERE duration_s IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_close_code', CAST(count(*) FILTER (WHERE close_code IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_description', CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_solution', CAST(count(*) FILTER (WHERE solution IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_opened_by', CAST(count(*) FILTER (WHERE opened_by IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_status', CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_sla_eligible', CAST(count(*) FILTER (WHERE sla_eligible IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'required_sla_state', CAST(count(*) FILTER (WHERE sla_state IS NULL) AS BIGINT) FROM clean
  UNION ALL SELECT 'domain_status', CAST(count(*) FILTER (WHERE status NOT IN ('Aguardando Problema', 'Encerrado', 'Encerrado Automaticamente', 'Sem Intervenção')) AS BIGINT) FROM clean
  UNION ALL SELECT 'domain_sla_eligible', CAST(count(*) FILTER (WHERE sla_eligible NOT IN ('SIM', 'NAO')) AS BIGINT) FROM clean
  UNION ALL SELECT 'domain_sla_state', CAST(count(*) FILTER (WHERE sla_state NOT IN ('SIM', 'NAO', 'NAO_APLICAVEL')) AS BIGINT) FROM clean
  UNION ALL SELECT 'domain_priority', CAST(count(*) FILTER (WHERE priority NOT IN ('1 - Crítica', '2 - Alta', '3 - Média', '4 - Baixa', '5 - Muito Baixa')) AS BIGINT) FROM clean
  UNION ALL SELECT 'flag_has_resolution', CAST(count(*) FILTER (WHERE has_resolution NOT IN (0, 1)) AS BIGINT) FROM clean
  UNION ALL SELECT 'flag_has_parent', CAST(count(*) FILTER (WHERE has_parent NOT IN (0, 1)) AS BIGINT) FROM clean
  UNION ALL SELECT 'flag_has_product', CAST(count(*) FILTER (WHERE has_product NOT IN (0, 1)) AS BIGINT) FROM clean
  UNION ALL SELECT 'flag_has_category', CAST(count(*) FILTER (WHERE has_category NOT IN (0, 1)) AS BIGINT) FROM clean
  UNION ALL SELECT 'flag_has_subcategory', CAST(count(*) FILTER (WHERE has_subcategory NOT IN (0, 1)) AS BIGINT) FROM clean
  UNION ALL SELECT 'flag_has_config_item', CAST(count(*) FILTER (WHERE has_config_item NOT IN (0, 1)) AS BIGINT) FROM clean
  UNION ALL SELECT 'flag_has_close_code', CAST(count(*) FILTER (WHERE has_close_code NOT IN (0, 1)) AS BIGINT) FROM clean
  UNION ALL SELECT 'flag_sla_breached', CAST(count(*) FILTER (WHERE sla_breached NOT IN (0, 1)) AS BIGINT) FROM clean
  UNION ALL SELECT 'flag_sla_not_applicable', CAST(count(*) FILTER (WHERE sla_not_applicable NOT IN (0, 1)) AS BIGINT) FROM clean
  UNION ALL SELECT 'closed_after_opened', CAST(count(*) FILTER (WHERE closed_at < opened_at) AS BIGINT) FROM clean
)
SELECT rule, failures, failures = 0 AS passed FROM rules
