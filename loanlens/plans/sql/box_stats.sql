-- Quartiles, 1.5 IQR whiskers and outlier counts per numeric applicant feature and class.
WITH long AS (
    UNPIVOT (SELECT TARGET, COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR,
             FLAG_OWN_REALTY, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS,
             NAME_HOUSING_TYPE, OCCUPATION_TYPE, ORGANIZATION_TYPE))::DOUBLE FROM application_train)
    ON COLUMNS(* EXCLUDE (TARGET)) INTO NAME column_name VALUE value
), q AS (
    SELECT column_name, TARGET, count(*) AS n,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3
    FROM long GROUP BY 1, 2
)
SELECT l.column_name, CAST(l.TARGET AS INTEGER) AS TARGET, any_value(q.n) AS n, any_value(q.q1) AS q1,
       any_value(q.median) AS median, any_value(q.q3) AS q3,
       min(CASE WHEN value >= q.q1 - 1.5 * (q.q3 - q.q1) THEN value END) AS lower_whisker,
       max(CASE WHEN value <= q.q3 + 1.5 * (q.q3 - q.q1) THEN value END) AS upper_whisker,
       count(*) FILTER (WHERE value < q.q1 - 1.5 * (q.q3 - q.q1) OR value > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM long l JOIN q ON l.column_name = q.column_name AND l.TARGET = q.TARGET
GROUP BY 1, 2
