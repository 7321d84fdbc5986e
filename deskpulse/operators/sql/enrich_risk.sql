WITH {{CLEAN}}, {{LATEST_SCORES}}, enriched AS (
  SELECT s.ticket_id, s.probability, c.team, c.product, c.priority, c.category, c.opened_at,
         CASE WHEN hour(c.opened_at) >= 18 THEN 'Noite' WHEN hour(c.opened_at) >= 12 THEN 'Tarde' WHEN hour(c.opened_at) >= 6 THEN 'Manhã' WHEN c.opened_at IS NOT NULL THEN 'Madrugada' END AS shift, CASE WHEN s.probability * 100.0 >= 90 THEN 'critico' WHEN s.probability * 100.0 >= 75 THEN 'alto' WHEN s.probability * 100.0 >= 60 THEN 'medio' ELSE 'baixo' END AS dashboard_band
  FROM latest_scores s LEFT JOIN clean c ON c.ticket_id = s.ticket_id
)
SELECT * FROM enriched
