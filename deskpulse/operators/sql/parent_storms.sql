WITH {{CLEAN}},
ch AS (SELECT parent_id, count(*) AS children FROM clean WHERE parent_id IS NOT NULL AND parent_id <> ticket_id GROUP BY parent_id),
top AS (SELECT * FROM ch ORDER BY children DESC, parent_id LIMIT 10)
SELECT parent_id, CAST(children AS BIGINT) AS children, parent_id IN (SELECT ticket_id FROM clean) AS parent_exists,
       CAST(row_number() OVER (ORDER BY children DESC, parent_id) AS INTEGER) AS rank
FROM top
