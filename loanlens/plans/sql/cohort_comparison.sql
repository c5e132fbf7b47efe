-- Unlabelled applicants' min-max scaled features beside the means over all, repaid and defaulted labelled rows.
WITH trainw AS (
    SELECT SK_ID_CURR, TARGET,
           CNT_CHILDREN::DOUBLE AS CNT_CHILDREN,
           AMT_INCOME_TOTAL::DOUBLE AS AMT_INCOME_TOTAL,
           AMT_CREDIT::DOUBLE AS AMT_CREDIT,
           AMT_ANNUITY::DOUBLE AS AMT_ANNUITY,
           AMT_GOODS_PRICE::DOUBLE AS AMT_GOODS_PRICE,
           REGION_POPULATION_RELATIVE::DOUBLE AS REGION_POPULATION_RELATIVE,
           DAYS_BIRTH::DOUBLE AS DAYS_BIRTH,
           DAYS_EMPLOYED::DOUBLE AS DAYS_EMPLOYED,
           DAYS_REGISTRATION::DOUBLE AS DAYS_REGISTRATION,
           DAYS_ID_PUBLISH::DOUBLE AS DAYS_ID_PUBLISH,
           OWN_CAR_AGE::DOUBLE AS OWN_CAR_AGE,
           CNT_FAM_MEMBERS::DOUBLE AS CNT_FAM_MEMBERS,
           REGION_RATING_CLIENT::DOUBLE AS REGION_RATING_CLIENT,
           HOUR_APPR_PROCESS_START::DOUBLE AS HOUR_APPR_PROCESS_START,
           EXT_SOURCE_1::DOUBLE AS EXT_SOURCE_1,
           EXT_SOURCE_2::DOUBLE AS EXT_SOURCE_2,
           EXT_SOURCE_3::DOUBLE AS EXT_SOURCE_3,
           DAYS_LAST_PHONE_CHANGE::DOUBLE AS DAYS_LAST_PHONE_CHANGE,
           AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE AS AMT_REQ_CREDIT_BUREAU_YEAR,
           FLAG_DOCUMENT_3::DOUBLE AS FLAG_DOCUMENT_3
    FROM application_train
), testw AS (
    SELECT SK_ID_CURR,
           CNT_CHILDREN::DOUBLE AS CNT_CHILDREN,
           AMT_INCOME_TOTAL::DOUBLE AS AMT_INCOME_TOTAL,
           AMT_CREDIT::DOUBLE AS AMT_CREDIT,
           AMT_ANNUITY::DOUBLE AS AMT_ANNUITY,
           AMT_GOODS_PRICE::DOUBLE AS AMT_GOODS_PRICE,
           REGION_POPULATION_RELATIVE::DOUBLE AS REGION_POPULATION_RELATIVE,
           DAYS_BIRTH::DOUBLE AS DAYS_BIRTH,
           DAYS_EMPLOYED::DOUBLE AS DAYS_EMPLOYED,
           DAYS_REGISTRATION::DOUBLE AS DAYS_REGISTRATION,
           DAYS_ID_PUBLISH::DOUBLE AS DAYS_ID_PUBLISH,
           OWN_CAR_AGE::DOUBLE AS OWN_CAR_AGE,
           CNT_FAM_MEMBERS::DOUBLE AS CNT_FAM_MEMBERS,
           REGION_RATING_CLIENT::DOUBLE AS REGION_RATING_CLIENT,
           HOUR_APPR_PROCESS_START::DOUBLE AS HOUR_APPR_PROCESS_START,
           EXT_SOURCE_1::DOUBLE AS EXT_SOURCE_1,
           EXT_SOURCE_2::DOUBLE AS EXT_SOURCE_2,
           EXT_SOURCE_3::DOUBLE AS EXT_SOURCE_3,
           DAYS_LAST_PHONE_CHANGE::DOUBLE AS DAYS_LAST_PHONE_CHANGE,
           AMT_REQ_CREDIT_BUREAU_YEAR::DOUBLE AS AMT_REQ_CREDIT_BUREAU_YEAR,
           FLAG_DOCUMENT_3::DOUBLE AS FLAG_DOCUMENT_3
    FROM application_test
), train AS (
    UNPIVOT trainw ON CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, REGION_POPULATION_RELATIVE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, OWN_CAR_AGE, CNT_FAM_MEMBERS, REGION_RATING_CLIENT, HOUR_APPR_PROCESS_START, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, DAYS_LAST_PHONE_CHANGE, AMT_REQ_CREDIT_BUREAU_YEAR, FLAG_DOCUMENT_3 INTO NAME feature VALUE x
), test AS (
    SELECT * FROM testw UNPIVOT INCLUDE NULLS (x FOR feature IN (CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, REGION_POPULATION_RELATIVE, DAYS_BIRTH, DAYS_EMPLOYED, DAYS_REGISTRATION, DAYS_ID_PUBLISH, OWN_CAR_AGE, CNT_FAM_MEMBERS, REGION_RATING_CLIENT, HOUR_APPR_PROCESS_START, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, DAYS_LAST_PHONE_CHANGE, AMT_REQ_CREDIT_BUREAU_YEAR, FLAG_DOCUMENT_3))
), bounds AS (
    SELECT feature, min(x) AS lo, max(x) AS hi FROM train GROUP BY 1
), cohort AS (
    SELECT t.feature,
           avg(CASE WHEN b.hi > b.lo THEN (x - b.lo) / (b.hi - b.lo) END) AS mean_all,
           avg(CASE WHEN b.hi > b.lo AND TARGET = 0 THEN (x - b.lo) / (b.hi - b.lo) END) AS mean_repaid,
           avg(CASE WHEN b.hi > b.lo AND TARGET = 1 THEN (x - b.lo) / (b.hi - b.lo) END) AS mean_defaulted
    FROM train t JOIN bounds b USING (feature) GROUP BY 1
)
SELECT s.SK_ID_CURR, s.feature,
       CASE WHEN b.hi > b.lo THEN (s.x - b.lo) / (b.hi - b.lo) END AS value,
       c.mean_all, c.mean_repaid, c.mean_defaulted
FROM test s JOIN bounds b USING (feature) JOIN cohort c USING (feature)
