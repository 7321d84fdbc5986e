WITH {{LATEST_SCORES}}
SELECT ticket_id, actual, probability, risk_pct, run_ts FROM latest_scores
