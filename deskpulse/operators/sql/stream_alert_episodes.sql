WITH latest AS (
  SELECT ticket_id, trim(config_item) AS config_item, opened_at FROM (
    SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at DESC) AS _rn FROM incidents) WHERE _rn = 1
),
marked AS (
  SELECT *, CAST(coalesce(opened_at > lag(opened_at) OVER w + INTERVAL 30 MINUTE, true) AS INTEGER) AS starts
  FROM latest WHERE config_item NOT IN ('', 'SEM_IC')
  WINDOW w AS (PARTITION BY config_item ORDER BY opened_at, ticket_id)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY config_item ORDER BY opened_at, ticket_id) AS episode FROM marked)
SELECT config_item, min(opened_at) AS start_at, max(opened_at) AS end_at, count(*) AS tickets,
       arg_min(ticket_id, (opened_at, ticket_id)) AS first_ticket
FROM numbered GROUP BY config_item, episode
