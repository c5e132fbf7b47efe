-- Cleaned applicants with first-appearance codes, the day sentinel nulled and five ratios.
WITH apps AS (
    SELECT SK_ID_CURR, TARGET, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, DAYS_EMPLOYED, DAYS_BIRTH,
           AMT_INCOME_TOTAL, AMT_CREDIT, CNT_FAM_MEMBERS, AMT_ANNUITY, 0 AS part
    FROM application_train
    UNION ALL
    SELECT SK_ID_CURR, NULL, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, DAYS_EMPLOYED, DAYS_BIRTH,
           AMT_INCOME_TOTAL, AMT_CREDIT, CNT_FAM_MEMBERS, AMT_ANNUITY, 1
    FROM application_test
), kept AS (
    SELECT *, row_number() OVER (ORDER BY part, SK_ID_CURR) AS ord
    FROM apps WHERE CODE_GENDER IS DISTINCT FROM 'XNA'
), gender AS (
    SELECT CODE_GENDER AS v, row_number() OVER (ORDER BY min(ord)) - 1 AS code
    FROM kept WHERE CODE_GENDER IS NOT NULL GROUP BY CODE_GENDER
), car AS (
    SELECT FLAG_OWN_CAR AS v, row_number() OVER (ORDER BY min(ord)) - 1 AS code
    FROM kept WHERE FLAG_OWN_CAR IS NOT NULL GROUP BY FLAG_OWN_CAR
), realty AS (
    SELECT FLAG_OWN_REALTY AS v, row_number() OVER (ORDER BY min(ord)) - 1 AS code
    FROM kept WHERE FLAG_OWN_REALTY IS NOT NULL GROUP BY FLAG_OWN_REALTY
), base AS (
    SELECT k.*, nullif(k.DAYS_EMPLOYED, 365243) AS days_emp,
           coalesce(g.code, -1) AS g_code, coalesce(c.code, -1) AS c_code, coalesce(r.code, -1) AS r_code
    FROM kept k
    LEFT JOIN gender g ON k.CODE_GENDER = g.v
    LEFT JOIN car c ON k.FLAG_OWN_CAR = c.v
    LEFT JOIN realty r ON k.FLAG_OWN_REALTY = r.v
)
SELECT
    SK_ID_CURR,
    CAST(TARGET AS INTEGER) AS TARGET,
    CAST(g_code AS INTEGER) AS CODE_GENDER,
    CAST(c_code AS INTEGER) AS FLAG_OWN_CAR,
    CAST(r_code AS INTEGER) AS FLAG_OWN_REALTY,
    CAST(days_emp AS BIGINT) AS DAYS_EMPLOYED,
    CASE WHEN days_emp IS NULL OR DAYS_BIRTH IS NULL THEN NULL
         WHEN DAYS_BIRTH <> 0 THEN days_emp::DOUBLE / DAYS_BIRTH
         WHEN days_emp > 0 THEN 'inf'::DOUBLE WHEN days_emp < 0 THEN '-inf'::DOUBLE END AS DAYS_EMPLOYED_PERC,
    CASE WHEN AMT_INCOME_TOTAL IS NULL OR AMT_CREDIT IS NULL THEN NULL
         WHEN AMT_CREDIT <> 0 THEN AMT_INCOME_TOTAL / AMT_CREDIT
         WHEN AMT_INCOME_TOTAL > 0 THEN 'inf'::DOUBLE WHEN AMT_INCOME_TOTAL < 0 THEN '-inf'::DOUBLE END AS INCOME_CREDIT_PERC,
    CASE WHEN AMT_INCOME_TOTAL IS NULL OR CNT_FAM_MEMBERS IS NULL THEN NULL
         WHEN CNT_FAM_MEMBERS <> 0 THEN AMT_INCOME_TOTAL / CNT_FAM_MEMBERS
         WHEN AMT_INCOME_TOTAL > 0 THEN 'inf'::DOUBLE WHEN AMT_INCOME_TOTAL < 0 THEN '-inf'::DOUBLE END AS INCOME_PER_PERSON,
    CASE WHEN AMT_ANNUITY IS NULL OR AMT_INCOME_TOTAL IS NULL THEN NULL
         WHEN AMT_INCOME_TOTAL <> 0 THEN AMT_ANNUITY / AMT_INCOME_TOTAL
         WHEN AMT_ANNUITY > 0 THEN 'inf'::DOUBLE WHEN AMT_ANNUITY < 0 THEN '-inf'::DOUBLE END AS ANNUITY_INCOME_PERC,
    CASE WHEN AMT_ANNUITY IS NULL OR AMT_CREDIT IS NULL THEN NULL
         WHEN AMT_CREDIT <> 0 THEN AMT_ANNUITY / AMT_CREDIT
         WHEN AMT_ANNUITY > 0 THEN 'inf'::DOUBLE WHEN AMT_ANNUITY < 0 THEN '-inf'::DOUBLE END AS PAYMENT_RATE
FROM base
