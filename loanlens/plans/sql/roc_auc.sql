-- ROC area of p = 1 - EXT_SOURCE_2 over labelled applicants, ties counting one half.
WITH s AS (
    SELECT TARGET AS y, 1 - EXT_SOURCE_2 AS p FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
), pairs AS (
    SELECT sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
    FROM s a JOIN s b ON a.y = 1 AND b.y <> 1
)
SELECT (SELECT count(*) FROM s WHERE y = 1) AS n_pos, (SELECT count(*) FROM s WHERE y <> 1) AS n_neg,
       CASE WHEN (SELECT count(*) FROM s WHERE y = 1) > 0 AND (SELECT count(*) FROM s WHERE y <> 1) > 0
            THEN wins / ((SELECT count(*) FROM s WHERE y = 1) * (SELECT count(*) FROM s WHERE y <> 1)) END AS auc
FROM pairs
