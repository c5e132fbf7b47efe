-- The distinct score with the lowest business cost, the smallest on ties.
WITH s AS (
    SELECT TARGET AS y, 1 - EXT_SOURCE_2 AS p FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
), t AS (SELECT DISTINCT p AS threshold FROM s), c AS (
    SELECT t.threshold,
           count(*) FILTER (WHERE s.y = 1 AND s.p > t.threshold) AS tp,
           count(*) FILTER (WHERE s.y = 1 AND s.p <= t.threshold) AS fn,
           count(*) FILTER (WHERE s.y <> 1 AND s.p > t.threshold) AS fp,
           count(*) FILTER (WHERE s.y <> 1 AND s.p <= t.threshold) AS tn
    FROM t, s GROUP BY t.threshold
)
SELECT threshold, tp, fn, fp, tn, (10.0 * fn + fp) / (10.0 * fn + fp + tp + tn) AS cost
FROM c ORDER BY cost, threshold LIMIT 1
