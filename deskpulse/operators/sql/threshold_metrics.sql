WITH {{LATEST_SCORES}},
s AS (SELECT CAST(actual AS DOUBLE) AS y, probability AS p FROM latest_scores WHERE actual IS NOT NULL),
cuts AS (SELECT round(CAST(unnest(range(1, 10)) AS DOUBLE) / 10, 1) AS cut),
tot AS (SELECT count(*) AS n, sum(y) AS pos, avg(y) AS base_rate, avg((p - y) * (p - y)) AS brier FROM s),
c AS (SELECT cut, count(*) FILTER (WHERE p >= cut AND y = 1) AS tp, count(*) FILTER (WHERE p >= cut AND y = 0) AS fp
      FROM cuts LEFT JOIN s ON true GROUP BY cut),
m AS (SELECT cut, tp, fp, CAST(pos AS BIGINT) - tp AS fn, n - CAST(pos AS BIGINT) - fp AS tn, n, pos, base_rate, brier,
             CASE WHEN tp + fp > 0 THEN CAST(tp AS DOUBLE) / (tp + fp) END AS prec,
             CASE WHEN pos > 0 THEN tp / pos END AS rec
      FROM c, tot)
SELECT cut, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       CASE WHEN n > 0 THEN CAST(tp + tn AS DOUBLE) / n END AS accuracy, prec AS precision, rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) WHEN prec IS NOT NULL AND rec IS NOT NULL THEN 0.0 END AS f1,
       base_rate, brier
FROM m
