WITH {{CLEAN}}
SELECT ticket_id, status, closed_at, resolved_at, sla_state, sla_breached, loaded_at AS source_loaded_at FROM clean
