-- Accuracy, recall, precision and F1 of class 1 for p = 1 - EXT_SOURCE_2 at 0.5; empty denominators give 0.
WITH c AS (
    SELECT count(*) FILTER (WHERE TARGET = 1 AND 1 - EXT_SOURCE_2 > 0.5) AS tp,
           count(*) FILTER (WHERE TARGET = 1 AND 1 - EXT_SOURCE_2 <= 0.5) AS fn,
           count(*) FILTER (WHERE TARGET <> 1 AND 1 - EXT_SOURCE_2 > 0.5) AS fp,
           count(*) FILTER (WHERE TARGET <> 1 AND 1 - EXT_SOURCE_2 <= 0.5) AS tn
    FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
)
SELECT 0.5::DOUBLE AS threshold,
       coalesce((tp + tn)::DOUBLE / nullif(tp + tn + fp + fn, 0), 0) AS accuracy,
       coalesce(tp::DOUBLE / nullif(tp + fn, 0), 0) AS recall,
       coalesce(tp::DOUBLE / nullif(tp + fp, 0), 0) AS precision,
       coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM c
