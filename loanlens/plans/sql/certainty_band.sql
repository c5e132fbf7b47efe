-- Decision, certainty and certainty band of p = 1 - EXT_SOURCE_2 at threshold 0.5 for every applicant.
WITH a AS (
    SELECT SK_ID_CURR, 1 - EXT_SOURCE_2 AS p FROM application_train WHERE EXT_SOURCE_2 IS NOT NULL
    UNION ALL
    SELECT SK_ID_CURR, 1 - EXT_SOURCE_2 FROM application_test WHERE EXT_SOURCE_2 IS NOT NULL
), d AS (
    SELECT SK_ID_CURR, CASE WHEN p > 0.5 THEN 'Refusé' ELSE 'Accordé' END AS decision,
           CASE WHEN p > 0.5 THEN (p - 0.5) / 0.5 ELSE (0.5 - p) / 0.5 END AS certainty
    FROM a
)
SELECT SK_ID_CURR, decision, certainty,
       CASE WHEN certainty < 1.0 / 3 THEN 'low' WHEN certainty < 2.0 / 3 THEN 'medium'
            WHEN certainty >= 2.0 / 3 THEN 'high' END AS band
FROM d
