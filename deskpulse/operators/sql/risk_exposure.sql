WITH {{CLEAN}}, {{LATEST_SCORES}}, enriched AS (
  SELECT s.ticket_id, s.probability, c.team, c.product, c.priority, c.category, c.opened_at,
         CASE WHEN hour(c.opened_at) >= 18 THEN 'Noite' WHEN hour(c.opened_at) >= 12 THEN 'Tarde' WHEN hour(c.opened_at) >= 6 THEN 'Manhã' WHEN c.opened_at IS NOT NULL THEN 'Madrugada' END AS shift, CASE WHEN s.probability * 100.0 >= 90 THEN 'critico' WHEN s.probability * 100.0 >= 75 THEN 'alto' WHEN s.probability * 100.0 >= 60 THEN 'medio' ELSE 'baixo' END AS dashboard_band
  FROM latest_scores s LEFT JOIN clean c ON c.ticket_id = s.ticket_id
),
counts AS (SELECT team, dashboard_band AS band, count(*) AS tickets FROM enriched WHERE team IS NOT NULL GROUP BY ALL),
per_team AS (SELECT team, sum(tickets) FILTER (WHERE band IN ('critico', 'alto')) AS hi, sum(tickets) FILTER (WHERE band = 'medio') AS mid FROM counts GROUP BY team),
ranks AS (SELECT team, row_number() OVER (ORDER BY coalesce(hi, 0) DESC, coalesce(mid, 0) DESC, team) AS team_rank FROM per_team)
SELECT team, band, CAST(tickets AS BIGINT) AS tickets, CAST(team_rank AS INTEGER) AS team_rank FROM counts JOIN ranks USING (team)
