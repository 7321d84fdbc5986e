WITH {{LATEST_SCORES}}
SELECT ticket_id, CASE WHEN probability * 100.0 >= 90 THEN 'critico' WHEN probability * 100.0 >= 75 THEN 'alto' WHEN probability * 100.0 >= 60 THEN 'medio' ELSE 'baixo' END AS dashboard_band, CASE WHEN probability >= 0.7 THEN 'alto' WHEN probability >= 0.3 THEN 'medio' ELSE 'baixo' END AS export_band FROM latest_scores
