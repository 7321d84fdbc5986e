WITH {{CLEAN}}, {{LABELS}}
SELECT ticket_id, regime_cluster, regime_name, theme_cluster FROM labels
