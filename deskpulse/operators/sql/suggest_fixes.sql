WITH {{CLEAN}}, texts AS (
  SELECT description, list_distinct(regexp_extract_all(nfc_normalize(lower(description)), '\p{L}{3,}')) AS words
  FROM (SELECT DISTINCT description FROM clean WHERE description IS NOT NULL)
),
opened AS (
  SELECT ticket_id, description FROM clean
  WHERE opened_at < TIMESTAMP '2025-12-10' AND (resolved_at IS NULL OR resolved_at >= TIMESTAMP '2025-12-10')
),
solved AS (
  SELECT description, close_code, count(*) AS n, max(resolved_at) AS last_at,
         arg_min(ticket_id, (-epoch_us(resolved_at), ticket_id)) AS example
  FROM clean
  WHERE resolved_at < TIMESTAMP '2025-12-10'
    AND close_code NOT IN ('AUTO_SEM_INTERVENCAO', 'AUTO_ENCERRADO', 'NAO_DOCUMENTADO')
  GROUP BY description, close_code
),
pairs AS (
  SELECT a.description AS open_text, b.description AS solved_text
  FROM texts a JOIN texts b
    ON a.description IN (SELECT description FROM opened) AND b.description IN (SELECT description FROM solved)
   AND len(a.words) > 0
   AND 3 * len(list_intersect(a.words, b.words)) >= len(a.words) + len(b.words)
),
found AS (
  SELECT o.ticket_id, s.close_code, sum(s.n) AS "similar", arg_min(s.example, (-epoch_us(s.last_at), s.example)) AS example
  FROM opened o JOIN pairs p ON o.description = p.open_text JOIN solved s ON s.description = p.solved_text
  GROUP BY o.ticket_id, s.close_code
)
SELECT ticket_id, close_code, CAST("similar" AS BIGINT) AS "similar",
       CAST(100.0 * "similar" / sum("similar") OVER (PARTITION BY ticket_id) AS DOUBLE) AS share_pct, example
FROM found
