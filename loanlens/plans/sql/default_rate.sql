-- Default percentage per value of every applicant string column over labelled and unlabelled applicants.
WITH apps AS (
    SELECT TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE,
           NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE
    FROM application_train
    UNION ALL
    SELECT NULL, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE,
           NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE
    FROM application_test
), long AS (
    UNPIVOT apps ON COLUMNS(* EXCLUDE (TARGET)) INTO NAME column_name VALUE value
)
SELECT column_name, value, count(*) AS n_rows, count(*) FILTER (WHERE TARGET = 1) AS n_default,
       100.0 * count(*) FILTER (WHERE TARGET = 1) / count(*) AS pct_default
FROM long GROUP BY 1, 2
