WITH {{LATEST_SCORES}},
s AS (SELECT actual, probability FROM latest_scores WHERE actual IS NOT NULL),
r AS (SELECT actual, rank() OVER (ORDER BY probability) + (count(*) OVER (PARTITION BY probability) - 1) / 2.0 AS rk FROM s),
t AS (SELECT count(*) FILTER (WHERE actual = 1) AS n_pos, count(*) FILTER (WHERE actual <> 1) AS n_neg,
             sum(rk) FILTER (WHERE actual = 1) AS rank_sum FROM r)
SELECT CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc,
       CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg FROM t
