WITH {{CLEAN}},
pairs AS (
  SELECT (epoch_us(source_resolved_at) - epoch_us(opened_at)) / 1000000.0 / duration_s AS ratio
  FROM clean WHERE source_resolved_at IS NOT NULL AND duration_s > 0
    AND epoch_us(source_resolved_at) - epoch_us(opened_at) > 0
),
stats AS (SELECT count(*) AS n, median(ratio) AS med FROM pairs),
unit AS (
  SELECT CASE WHEN n >= 20 AND med > 0 THEN
    (SELECT u FROM (VALUES (1), (60), (3600)) v(u) ORDER BY abs(ln(med) - ln(u)), u LIMIT 1)
    ELSE 1 END AS unit_s FROM stats
)
SELECT ticket_id,
       coalesce((epoch_us(source_resolved_at) - epoch_us(opened_at)) / 3600000000.0,
                duration_s * unit_s / 3600.0) AS hours,
       CAST(unit_s AS INTEGER) AS unit_s
FROM clean, unit
