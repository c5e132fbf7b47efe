-- Bureau credits rolled up per applicant: all, active and closed; monthly balances first per credit.
WITH per_credit AS (
    SELECT SK_ID_BUREAU, min(MONTHS_BALANCE)::DOUBLE AS MONTHS_BALANCE_MIN,
           max(MONTHS_BALANCE)::DOUBLE AS MONTHS_BALANCE_MAX, count(*) AS MONTHS_BALANCE_SIZE
    FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY 1
), b AS (
    SELECT bu.*, pc.MONTHS_BALANCE_MIN, pc.MONTHS_BALANCE_MAX, pc.MONTHS_BALANCE_SIZE
    FROM bureau bu LEFT JOIN per_credit pc ON bu.SK_ID_BUREAU = pc.SK_ID_BUREAU
    WHERE bu.SK_ID_CURR IS NOT NULL
)
SELECT
    SK_ID_CURR,
    min(DAYS_CREDIT)::DOUBLE AS BURO_DAYS_CREDIT_MIN,
    max(DAYS_CREDIT)::DOUBLE AS BURO_DAYS_CREDIT_MAX,
    CASE WHEN isnan(avg(DAYS_CREDIT)) THEN NULL ELSE avg(DAYS_CREDIT) END AS BURO_DAYS_CREDIT_MEAN,
    CASE WHEN isnan(var_samp(DAYS_CREDIT)) THEN NULL ELSE var_samp(DAYS_CREDIT) END AS BURO_DAYS_CREDIT_VAR,
    min(DAYS_CREDIT_ENDDATE)::DOUBLE AS BURO_DAYS_CREDIT_ENDDATE_MIN,
    max(DAYS_CREDIT_ENDDATE)::DOUBLE AS BURO_DAYS_CREDIT_ENDDATE_MAX,
    CASE WHEN isnan(avg(DAYS_CREDIT_ENDDATE)) THEN NULL ELSE avg(DAYS_CREDIT_ENDDATE) END AS BURO_DAYS_CREDIT_ENDDATE_MEAN,
    CASE WHEN isnan(avg(DAYS_CREDIT_UPDATE)) THEN NULL ELSE avg(DAYS_CREDIT_UPDATE) END AS BURO_DAYS_CREDIT_UPDATE_MEAN,
    max(CREDIT_DAY_OVERDUE)::DOUBLE AS BURO_CREDIT_DAY_OVERDUE_MAX,
    CASE WHEN isnan(avg(CREDIT_DAY_OVERDUE)) THEN NULL ELSE avg(CREDIT_DAY_OVERDUE) END AS BURO_CREDIT_DAY_OVERDUE_MEAN,
    CASE WHEN isnan(avg(AMT_CREDIT_MAX_OVERDUE)) THEN NULL ELSE avg(AMT_CREDIT_MAX_OVERDUE) END AS BURO_AMT_CREDIT_MAX_OVERDUE_MEAN,
    max(AMT_CREDIT_SUM)::DOUBLE AS BURO_AMT_CREDIT_SUM_MAX,
    CASE WHEN isnan(avg(AMT_CREDIT_SUM)) THEN NULL ELSE avg(AMT_CREDIT_SUM) END AS BURO_AMT_CREDIT_SUM_MEAN,
    CASE WHEN count(AMT_CREDIT_SUM) = 0 THEN 0 WHEN isnan(sum(AMT_CREDIT_SUM)) THEN NULL ELSE sum(AMT_CREDIT_SUM) END AS BURO_AMT_CREDIT_SUM_SUM,
    max(AMT_CREDIT_SUM_DEBT)::DOUBLE AS BURO_AMT_CREDIT_SUM_DEBT_MAX,
    CASE WHEN isnan(avg(AMT_CREDIT_SUM_DEBT)) THEN NULL ELSE avg(AMT_CREDIT_SUM_DEBT) END AS BURO_AMT_CREDIT_SUM_DEBT_MEAN,
    CASE WHEN count(AMT_CREDIT_SUM_DEBT) = 0 THEN 0 WHEN isnan(sum(AMT_CREDIT_SUM_DEBT)) THEN NULL ELSE sum(AMT_CREDIT_SUM_DEBT) END AS BURO_AMT_CREDIT_SUM_DEBT_SUM,
    CASE WHEN isnan(avg(AMT_CREDIT_SUM_OVERDUE)) THEN NULL ELSE avg(AMT_CREDIT_SUM_OVERDUE) END AS BURO_AMT_CREDIT_SUM_OVERDUE_MEAN,
    CASE WHEN isnan(avg(AMT_CREDIT_SUM_LIMIT)) THEN NULL ELSE avg(AMT_CREDIT_SUM_LIMIT) END AS BURO_AMT_CREDIT_SUM_LIMIT_MEAN,
    CASE WHEN count(AMT_CREDIT_SUM_LIMIT) = 0 THEN 0 WHEN isnan(sum(AMT_CREDIT_SUM_LIMIT)) THEN NULL ELSE sum(AMT_CREDIT_SUM_LIMIT) END AS BURO_AMT_CREDIT_SUM_LIMIT_SUM,
    max(AMT_ANNUITY)::DOUBLE AS BURO_AMT_ANNUITY_MAX,
    CASE WHEN isnan(avg(AMT_ANNUITY)) THEN NULL ELSE avg(AMT_ANNUITY) END AS BURO_AMT_ANNUITY_MEAN,
    CASE WHEN count(CNT_CREDIT_PROLONG) = 0 THEN 0 WHEN isnan(sum(CNT_CREDIT_PROLONG)) THEN NULL ELSE sum(CNT_CREDIT_PROLONG) END AS BURO_CNT_CREDIT_PROLONG_SUM,
    min(MONTHS_BALANCE_MIN)::DOUBLE AS BURO_MONTHS_BALANCE_MIN_MIN,
    max(MONTHS_BALANCE_MAX)::DOUBLE AS BURO_MONTHS_BALANCE_MAX_MAX,
    CASE WHEN isnan(avg(MONTHS_BALANCE_SIZE)) THEN NULL ELSE avg(MONTHS_BALANCE_SIZE) END AS BURO_MONTHS_BALANCE_SIZE_MEAN,
    CASE WHEN count(MONTHS_BALANCE_SIZE) = 0 THEN 0 WHEN isnan(sum(MONTHS_BALANCE_SIZE)) THEN NULL ELSE sum(MONTHS_BALANCE_SIZE) END AS BURO_MONTHS_BALANCE_SIZE_SUM,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN min(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT END)::DOUBLE END AS ACTIVE_DAYS_CREDIT_MIN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT END)::DOUBLE END AS ACTIVE_DAYS_CREDIT_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT END) END END AS ACTIVE_DAYS_CREDIT_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(var_samp(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT END)) THEN NULL ELSE var_samp(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT END) END END AS ACTIVE_DAYS_CREDIT_VAR,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN min(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT_ENDDATE END)::DOUBLE END AS ACTIVE_DAYS_CREDIT_ENDDATE_MIN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT_ENDDATE END)::DOUBLE END AS ACTIVE_DAYS_CREDIT_ENDDATE_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT_ENDDATE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT_ENDDATE END) END END AS ACTIVE_DAYS_CREDIT_ENDDATE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT_UPDATE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN DAYS_CREDIT_UPDATE END) END END AS ACTIVE_DAYS_CREDIT_UPDATE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Active' THEN CREDIT_DAY_OVERDUE END)::DOUBLE END AS ACTIVE_CREDIT_DAY_OVERDUE_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN CREDIT_DAY_OVERDUE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN CREDIT_DAY_OVERDUE END) END END AS ACTIVE_CREDIT_DAY_OVERDUE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_MAX_OVERDUE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_MAX_OVERDUE END) END END AS ACTIVE_AMT_CREDIT_MAX_OVERDUE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM END)::DOUBLE END AS ACTIVE_AMT_CREDIT_SUM_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM END) END END AS ACTIVE_AMT_CREDIT_SUM_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN count(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM END)) THEN NULL ELSE sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM END) END END AS ACTIVE_AMT_CREDIT_SUM_SUM,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_DEBT END)::DOUBLE END AS ACTIVE_AMT_CREDIT_SUM_DEBT_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_DEBT END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_DEBT END) END END AS ACTIVE_AMT_CREDIT_SUM_DEBT_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN count(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_DEBT END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_DEBT END)) THEN NULL ELSE sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_DEBT END) END END AS ACTIVE_AMT_CREDIT_SUM_DEBT_SUM,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_OVERDUE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_OVERDUE END) END END AS ACTIVE_AMT_CREDIT_SUM_OVERDUE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_LIMIT END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_LIMIT END) END END AS ACTIVE_AMT_CREDIT_SUM_LIMIT_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN count(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_LIMIT END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_LIMIT END)) THEN NULL ELSE sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_CREDIT_SUM_LIMIT END) END END AS ACTIVE_AMT_CREDIT_SUM_LIMIT_SUM,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_ANNUITY END)::DOUBLE END AS ACTIVE_AMT_ANNUITY_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_ANNUITY END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN AMT_ANNUITY END) END END AS ACTIVE_AMT_ANNUITY_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN count(CASE WHEN CREDIT_ACTIVE = 'Active' THEN CNT_CREDIT_PROLONG END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN CNT_CREDIT_PROLONG END)) THEN NULL ELSE sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN CNT_CREDIT_PROLONG END) END END AS ACTIVE_CNT_CREDIT_PROLONG_SUM,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN min(CASE WHEN CREDIT_ACTIVE = 'Active' THEN MONTHS_BALANCE_MIN END)::DOUBLE END AS ACTIVE_MONTHS_BALANCE_MIN_MIN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Active' THEN MONTHS_BALANCE_MAX END)::DOUBLE END AS ACTIVE_MONTHS_BALANCE_MAX_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN MONTHS_BALANCE_SIZE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Active' THEN MONTHS_BALANCE_SIZE END) END END AS ACTIVE_MONTHS_BALANCE_SIZE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') > 0 THEN CASE WHEN count(CASE WHEN CREDIT_ACTIVE = 'Active' THEN MONTHS_BALANCE_SIZE END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN MONTHS_BALANCE_SIZE END)) THEN NULL ELSE sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN MONTHS_BALANCE_SIZE END) END END AS ACTIVE_MONTHS_BALANCE_SIZE_SUM,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN min(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT END)::DOUBLE END AS CLOSED_DAYS_CREDIT_MIN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT END)::DOUBLE END AS CLOSED_DAYS_CREDIT_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT END) END END AS CLOSED_DAYS_CREDIT_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(var_samp(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT END)) THEN NULL ELSE var_samp(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT END) END END AS CLOSED_DAYS_CREDIT_VAR,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN min(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT_ENDDATE END)::DOUBLE END AS CLOSED_DAYS_CREDIT_ENDDATE_MIN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT_ENDDATE END)::DOUBLE END AS CLOSED_DAYS_CREDIT_ENDDATE_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT_ENDDATE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT_ENDDATE END) END END AS CLOSED_DAYS_CREDIT_ENDDATE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT_UPDATE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN DAYS_CREDIT_UPDATE END) END END AS CLOSED_DAYS_CREDIT_UPDATE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN CREDIT_DAY_OVERDUE END)::DOUBLE END AS CLOSED_CREDIT_DAY_OVERDUE_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN CREDIT_DAY_OVERDUE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN CREDIT_DAY_OVERDUE END) END END AS CLOSED_CREDIT_DAY_OVERDUE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_MAX_OVERDUE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_MAX_OVERDUE END) END END AS CLOSED_AMT_CREDIT_MAX_OVERDUE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM END)::DOUBLE END AS CLOSED_AMT_CREDIT_SUM_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM END) END END AS CLOSED_AMT_CREDIT_SUM_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN count(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM END)) THEN NULL ELSE sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM END) END END AS CLOSED_AMT_CREDIT_SUM_SUM,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_DEBT END)::DOUBLE END AS CLOSED_AMT_CREDIT_SUM_DEBT_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_DEBT END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_DEBT END) END END AS CLOSED_AMT_CREDIT_SUM_DEBT_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN count(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_DEBT END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_DEBT END)) THEN NULL ELSE sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_DEBT END) END END AS CLOSED_AMT_CREDIT_SUM_DEBT_SUM,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_OVERDUE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_OVERDUE END) END END AS CLOSED_AMT_CREDIT_SUM_OVERDUE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_LIMIT END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_LIMIT END) END END AS CLOSED_AMT_CREDIT_SUM_LIMIT_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN count(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_LIMIT END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_LIMIT END)) THEN NULL ELSE sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_CREDIT_SUM_LIMIT END) END END AS CLOSED_AMT_CREDIT_SUM_LIMIT_SUM,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_ANNUITY END)::DOUBLE END AS CLOSED_AMT_ANNUITY_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_ANNUITY END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN AMT_ANNUITY END) END END AS CLOSED_AMT_ANNUITY_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN count(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN CNT_CREDIT_PROLONG END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN CNT_CREDIT_PROLONG END)) THEN NULL ELSE sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN CNT_CREDIT_PROLONG END) END END AS CLOSED_CNT_CREDIT_PROLONG_SUM,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN min(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN MONTHS_BALANCE_MIN END)::DOUBLE END AS CLOSED_MONTHS_BALANCE_MIN_MIN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN max(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN MONTHS_BALANCE_MAX END)::DOUBLE END AS CLOSED_MONTHS_BALANCE_MAX_MAX,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN isnan(avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN MONTHS_BALANCE_SIZE END)) THEN NULL ELSE avg(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN MONTHS_BALANCE_SIZE END) END END AS CLOSED_MONTHS_BALANCE_SIZE_MEAN,
    CASE WHEN count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') > 0 THEN CASE WHEN count(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN MONTHS_BALANCE_SIZE END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN MONTHS_BALANCE_SIZE END)) THEN NULL ELSE sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN MONTHS_BALANCE_SIZE END) END END AS CLOSED_MONTHS_BALANCE_SIZE_SUM
FROM b GROUP BY SK_ID_CURR
