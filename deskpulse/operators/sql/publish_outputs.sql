WITH {{CLEAN}}
SELECT 'tickets' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM clean
UNION ALL SELECT 'breach_scores', count(*) FROM breach_scores
UNION ALL SELECT 'duration_predictions', count(*) FROM duration_predictions
UNION ALL SELECT 'ticket_clusters', count(*) FROM ticket_clusters
UNION ALL SELECT 'volume_forecasts', count(*) FROM volume_forecasts
UNION ALL SELECT 'shift_forecasts', count(*) FROM shift_forecasts
