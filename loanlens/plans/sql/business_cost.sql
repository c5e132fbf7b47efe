-- Confusion counts and business cost of p = 1 - EXT_SOURCE_2 at threshold 0.5.
WITH c AS (
    SELECT count(*) FILTER (WHERE TARGET = 1 AND 1 - EXT_SOURCE_2 > 0.5) AS tp,
           count(*) FILTER (WHERE TARGET = 1 AND 1 - EXT_SOURCE_2 <= 0.5) AS fn,
           count(*) FILTER (WHERE TARGET <> 1 AND 1 - EXT_SOURCE_2 > 0.5) AS fp,
           count(*) FILTER (WHERE TARGET <> 1 AND 1 - EXT_SOURCE_2 <= 0.5) AS tn
    FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
)
SELECT 0.5::DOUBLE AS threshold, tp, fn, fp, tn, (10.0 * fn + fp) / (10.0 * fn + fp + tp + tn) AS cost FROM c
