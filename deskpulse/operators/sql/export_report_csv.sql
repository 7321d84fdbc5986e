WITH {{LATEST_SCORES}}
SELECT ticket_id, probability,
       CASE WHEN probability >= 0.7 THEN 'alto' WHEN probability >= 0.3 THEN 'medio' ELSE 'baixo' END AS export_band
FROM latest_scores
