WITH {{CLEAN}}
SELECT ticket_id, hour(opened_at) AS hour, isodow(opened_at) - 1 AS weekday, month(opened_at) AS month,
       isodow(opened_at) - 1 >= 5 AS weekend, hour(opened_at) < 8 OR hour(opened_at) >= 18 AS off_hours,
       CASE WHEN hour(opened_at) >= 18 THEN 'Noite' WHEN hour(opened_at) >= 12 THEN 'Tarde' WHEN hour(opened_at) >= 6 THEN 'Manhã' ELSE 'Madrugada' END AS shift,
       opened_by = 'Monitoramento' AS monitoring,
       CASE WHEN regexp_matches(priority, '^[0-9]') THEN CAST(substr(priority, 1, 1) AS INTEGER) END AS priority_no,
       CASE WHEN duration_s >= 0 THEN ln(1 + CAST(duration_s AS DOUBLE)) END AS log_duration,
       coalesce(contains(lower(description), 'application monitoring'), false) AS app_monitoring
FROM clean
