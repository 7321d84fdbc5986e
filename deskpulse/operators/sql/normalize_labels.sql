WITH f AS (
  SELECT *, trim(strip_accents(lower(priority))) AS folded,
         regexp_extract(trim(strip_accents(lower(priority))), '^p?\s*([1-5])', 1) AS digit
  FROM incidents
)
SELECT ticket_id, loaded_at,
       CASE WHEN priority IS NULL THEN '-'
            WHEN digit <> '' THEN 'P' || digit
            WHEN contains(folded, 'critica') THEN 'P1'
            WHEN contains(folded, 'alta') THEN 'P2'
            WHEN contains(folded, 'media') THEN 'P3'
            WHEN contains(folded, 'muito baixa') THEN 'P5'
            WHEN contains(folded, 'baixa') THEN 'P4'
            ELSE trim(priority) END AS priority_short,
       CASE WHEN trim(team) = '' OR lower(trim(team)) IN ('nan', 'none', 'null', '-', 'sem_grupo') THEN NULL ELSE trim(team) END AS team_clean,
       CASE WHEN trim(product) = '' OR lower(trim(product)) IN ('nan', 'none', 'null', '-', 'sem_grupo') THEN NULL ELSE trim(product) END AS product_clean,
       CASE WHEN trim(config_item) = '' OR lower(trim(config_item)) IN ('nan', 'none', 'null', '-', 'sem_grupo') THEN NULL ELSE trim(config_item) END AS config_item_clean
FROM f
