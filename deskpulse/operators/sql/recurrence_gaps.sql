WITH {{CLEAN}}, {{GAPS}}
SELECT ticket_id, config_item, gap_prev_h, to_next_h, coalesce(to_next_h >= 0 AND to_next_h <= 24, false) AS relapse FROM gaps
