WITH {{CLEAN}}
SELECT ticket_id, opened_at, team, priority, product FROM clean
WHERE opened_at >= TIMESTAMP '2025-11-10 00:00:00' AND opened_at < TIMESTAMP '2025-12-10 00:00:00'
