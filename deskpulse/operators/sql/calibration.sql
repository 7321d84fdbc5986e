WITH {{LATEST_SCORES}},
s AS (SELECT probability * 100.0 AS p, CAST(actual AS DOUBLE) AS y FROM latest_scores WHERE actual IS NOT NULL),
b AS (SELECT *, CASE WHEN p <= 10 THEN '(0,10]' WHEN p <= 25 THEN '(10,25]' WHEN p <= 50 THEN '(25,50]'
                     WHEN p <= 75 THEN '(50,75]' WHEN p <= 90 THEN '(75,90]' WHEN p <= 100 THEN '(90,100]' END AS bin FROM s)
SELECT bin, CAST(count(*) AS BIGINT) AS n, avg(p) AS mean_p, avg(y) AS breach_rate FROM b WHERE bin IS NOT NULL GROUP BY bin
