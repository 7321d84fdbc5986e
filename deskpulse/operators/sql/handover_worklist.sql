WITH {{CLEAN}}, {{LATEST_SCORES}}, {{LATEST_DURATIONS}}, h AS (
  SELECT ticket_id, team,
         (epoch_us(TIMESTAMP '2025-12-09 18:00:00') - epoch_us(opened_at)) / 3600000000.0 AS age_h,
         CASE priority WHEN '1 - Crítica' THEN 4 WHEN '2 - Alta' THEN 4 WHEN '3 - Média' THEN 12
              WHEN '4 - Baixa' THEN 24 WHEN '5 - Muito Baixa' THEN 96 END AS lim,
         opened_at >= TIMESTAMP '2025-12-09 12:00:00' AS own
  FROM clean
  WHERE opened_at >= TIMESTAMP '2025-12-09 00:00:00' AND opened_at < TIMESTAMP '2025-12-09 18:00:00'
    AND (source_resolved_at IS NULL OR source_resolved_at > TIMESTAMP '2025-12-09 18:00:00')
),
hand AS (
  SELECT ticket_id, team, age_h, CASE WHEN lim IS NOT NULL THEN age_h * 100.0 / lim END AS limit_pct, own FROM h
)
SELECT h.ticket_id, h.limit_pct, s.probability,
       CASE WHEN d.predicted_s IS NOT NULL THEN greatest(0.0, d.predicted_s / 3600.0 - h.age_h) END AS remaining_h,
       CAST(row_number() OVER (ORDER BY h.limit_pct DESC NULLS LAST, s.probability DESC NULLS LAST, h.ticket_id) AS INTEGER) AS position
FROM hand h LEFT JOIN latest_scores s USING (ticket_id) LEFT JOIN latest_durations d USING (ticket_id)
