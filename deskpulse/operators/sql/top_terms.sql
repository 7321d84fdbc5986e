WITH {{CLEAN}},
t AS (SELECT DISTINCT ticket_id, tok FROM (SELECT ticket_id, unnest(regexp_split_to_array(lower(description), '[^\p{L}\p{N}]+')) AS tok FROM clean)
      WHERE length(tok) >= 3 AND NOT regexp_matches(tok, '^[0-9]+$') AND tok NOT IN ('a','ao','aos','as','com','como','da','das','de','do','dos','e','em','entre','era','essa','esse','esta','este','foi','ha','isso','isto','ja','mais','mas','na','nas','nao','no','nos','o','os','ou','para','pela','pelas','pelo','pelos','por','que','se','sem','ser','seu','sua','sao','tem','um','uma','the','and','for','with','from','that','this','are','was','were','has','have','had','not','but','all','any','can','will','into','over','under','out','off','per','via','on','of','to','in','at','by','is','it','be','as','or','an','srv','inc')),
c AS (SELECT tok AS token, count(*) AS docs FROM t GROUP BY tok ORDER BY docs DESC, token LIMIT 20)
SELECT token, CAST(docs AS BIGINT) AS docs, CAST(row_number() OVER (ORDER BY docs DESC, token) AS INTEGER) AS rank FROM c
