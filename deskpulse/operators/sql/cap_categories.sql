WITH {{CLEAN}},
ci AS (SELECT config_item FROM clean WHERE config_item IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, config_item LIMIT 100),
ca AS (SELECT category FROM clean WHERE category IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, category LIMIT 30),
sc AS (SELECT subcategory FROM clean WHERE subcategory IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, subcategory LIMIT 30)
SELECT ticket_id,
       CASE WHEN config_item IN (SELECT config_item FROM ci) THEN config_item ELSE 'OUTROS' END AS config_item,
       CASE WHEN category IN (SELECT category FROM ca) THEN category ELSE 'OUTROS' END AS category,
       CASE WHEN subcategory IN (SELECT subcategory FROM sc) THEN subcategory ELSE 'OUTROS' END AS subcategory,
       CASE WHEN priority = '1 - Crítica' THEN '2 - Alta' ELSE priority END AS priority
FROM clean
