-- Card statements rolled up per applicant: min, max, mean, sum and variance of every numeric column.
SELECT
    SK_ID_CURR,
    min(MONTHS_BALANCE)::DOUBLE AS CC_MONTHS_BALANCE_MIN,
    max(MONTHS_BALANCE)::DOUBLE AS CC_MONTHS_BALANCE_MAX,
    CASE WHEN isnan(avg(MONTHS_BALANCE)) THEN NULL ELSE avg(MONTHS_BALANCE) END AS CC_MONTHS_BALANCE_MEAN,
    CASE WHEN count(MONTHS_BALANCE) = 0 THEN 0 WHEN isnan(sum(MONTHS_BALANCE)) THEN NULL ELSE sum(MONTHS_BALANCE) END AS CC_MONTHS_BALANCE_SUM,
    CASE WHEN isnan(var_samp(MONTHS_BALANCE)) THEN NULL ELSE var_samp(MONTHS_BALANCE) END AS CC_MONTHS_BALANCE_VAR,
    min(AMT_BALANCE)::DOUBLE AS CC_AMT_BALANCE_MIN,
    max(AMT_BALANCE)::DOUBLE AS CC_AMT_BALANCE_MAX,
    CASE WHEN isnan(avg(AMT_BALANCE)) THEN NULL ELSE avg(AMT_BALANCE) END AS CC_AMT_BALANCE_MEAN,
    CASE WHEN count(AMT_BALANCE) = 0 THEN 0 WHEN isnan(sum(AMT_BALANCE)) THEN NULL ELSE sum(AMT_BALANCE) END AS CC_AMT_BALANCE_SUM,
    CASE WHEN isnan(var_samp(AMT_BALANCE)) THEN NULL ELSE var_samp(AMT_BALANCE) END AS CC_AMT_BALANCE_VAR,
    min(AMT_CREDIT_LIMIT_ACTUAL)::DOUBLE AS CC_AMT_CREDIT_LIMIT_ACTUAL_MIN,
    max(AMT_CREDIT_LIMIT_ACTUAL)::DOUBLE AS CC_AMT_CREDIT_LIMIT_ACTUAL_MAX,
    CASE WHEN isnan(avg(AMT_CREDIT_LIMIT_ACTUAL)) THEN NULL ELSE avg(AMT_CREDIT_LIMIT_ACTUAL) END AS CC_AMT_CREDIT_LIMIT_ACTUAL_MEAN,
    CASE WHEN count(AMT_CREDIT_LIMIT_ACTUAL) = 0 THEN 0 WHEN isnan(sum(AMT_CREDIT_LIMIT_ACTUAL)) THEN NULL ELSE sum(AMT_CREDIT_LIMIT_ACTUAL) END AS CC_AMT_CREDIT_LIMIT_ACTUAL_SUM,
    CASE WHEN isnan(var_samp(AMT_CREDIT_LIMIT_ACTUAL)) THEN NULL ELSE var_samp(AMT_CREDIT_LIMIT_ACTUAL) END AS CC_AMT_CREDIT_LIMIT_ACTUAL_VAR,
    min(AMT_DRAWINGS_ATM_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_ATM_CURRENT_MIN,
    max(AMT_DRAWINGS_ATM_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_ATM_CURRENT_MAX,
    CASE WHEN isnan(avg(AMT_DRAWINGS_ATM_CURRENT)) THEN NULL ELSE avg(AMT_DRAWINGS_ATM_CURRENT) END AS CC_AMT_DRAWINGS_ATM_CURRENT_MEAN,
    CASE WHEN count(AMT_DRAWINGS_ATM_CURRENT) = 0 THEN 0 WHEN isnan(sum(AMT_DRAWINGS_ATM_CURRENT)) THEN NULL ELSE sum(AMT_DRAWINGS_ATM_CURRENT) END AS CC_AMT_DRAWINGS_ATM_CURRENT_SUM,
    CASE WHEN isnan(var_samp(AMT_DRAWINGS_ATM_CURRENT)) THEN NULL ELSE var_samp(AMT_DRAWINGS_ATM_CURRENT) END AS CC_AMT_DRAWINGS_ATM_CURRENT_VAR,
    min(AMT_DRAWINGS_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_CURRENT_MIN,
    max(AMT_DRAWINGS_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_CURRENT_MAX,
    CASE WHEN isnan(avg(AMT_DRAWINGS_CURRENT)) THEN NULL ELSE avg(AMT_DRAWINGS_CURRENT) END AS CC_AMT_DRAWINGS_CURRENT_MEAN,
    CASE WHEN count(AMT_DRAWINGS_CURRENT) = 0 THEN 0 WHEN isnan(sum(AMT_DRAWINGS_CURRENT)) THEN NULL ELSE sum(AMT_DRAWINGS_CURRENT) END AS CC_AMT_DRAWINGS_CURRENT_SUM,
    CASE WHEN isnan(var_samp(AMT_DRAWINGS_CURRENT)) THEN NULL ELSE var_samp(AMT_DRAWINGS_CURRENT) END AS CC_AMT_DRAWINGS_CURRENT_VAR,
    min(AMT_DRAWINGS_POS_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_POS_CURRENT_MIN,
    max(AMT_DRAWINGS_POS_CURRENT)::DOUBLE AS CC_AMT_DRAWINGS_POS_CURRENT_MAX,
    CASE WHEN isnan(avg(AMT_DRAWINGS_POS_CURRENT)) THEN NULL ELSE avg(AMT_DRAWINGS_POS_CURRENT) END AS CC_AMT_DRAWINGS_POS_CURRENT_MEAN,
    CASE WHEN count(AMT_DRAWINGS_POS_CURRENT) = 0 THEN 0 WHEN isnan(sum(AMT_DRAWINGS_POS_CURRENT)) THEN NULL ELSE sum(AMT_DRAWINGS_POS_CURRENT) END AS CC_AMT_DRAWINGS_POS_CURRENT_SUM,
    CASE WHEN isnan(var_samp(AMT_DRAWINGS_POS_CURRENT)) THEN NULL ELSE var_samp(AMT_DRAWINGS_POS_CURRENT) END AS CC_AMT_DRAWINGS_POS_CURRENT_VAR,
    min(AMT_INST_MIN_REGULARITY)::DOUBLE AS CC_AMT_INST_MIN_REGULARITY_MIN,
    max(AMT_INST_MIN_REGULARITY)::DOUBLE AS CC_AMT_INST_MIN_REGULARITY_MAX,
    CASE WHEN isnan(avg(AMT_INST_MIN_REGULARITY)) THEN NULL ELSE avg(AMT_INST_MIN_REGULARITY) END AS CC_AMT_INST_MIN_REGULARITY_MEAN,
    CASE WHEN count(AMT_INST_MIN_REGULARITY) = 0 THEN 0 WHEN isnan(sum(AMT_INST_MIN_REGULARITY)) THEN NULL ELSE sum(AMT_INST_MIN_REGULARITY) END AS CC_AMT_INST_MIN_REGULARITY_SUM,
    CASE WHEN isnan(var_samp(AMT_INST_MIN_REGULARITY)) THEN NULL ELSE var_samp(AMT_INST_MIN_REGULARITY) END AS CC_AMT_INST_MIN_REGULARITY_VAR,
    min(AMT_PAYMENT_CURRENT)::DOUBLE AS CC_AMT_PAYMENT_CURRENT_MIN,
    max(AMT_PAYMENT_CURRENT)::DOUBLE AS CC_AMT_PAYMENT_CURRENT_MAX,
    CASE WHEN isnan(avg(AMT_PAYMENT_CURRENT)) THEN NULL ELSE avg(AMT_PAYMENT_CURRENT) END AS CC_AMT_PAYMENT_CURRENT_MEAN,
    CASE WHEN count(AMT_PAYMENT_CURRENT) = 0 THEN 0 WHEN isnan(sum(AMT_PAYMENT_CURRENT)) THEN NULL ELSE sum(AMT_PAYMENT_CURRENT) END AS CC_AMT_PAYMENT_CURRENT_SUM,
    CASE WHEN isnan(var_samp(AMT_PAYMENT_CURRENT)) THEN NULL ELSE var_samp(AMT_PAYMENT_CURRENT) END AS CC_AMT_PAYMENT_CURRENT_VAR,
    min(AMT_PAYMENT_TOTAL_CURRENT)::DOUBLE AS CC_AMT_PAYMENT_TOTAL_CURRENT_MIN,
    max(AMT_PAYMENT_TOTAL_CURRENT)::DOUBLE AS CC_AMT_PAYMENT_TOTAL_CURRENT_MAX,
    CASE WHEN isnan(avg(AMT_PAYMENT_TOTAL_CURRENT)) THEN NULL ELSE avg(AMT_PAYMENT_TOTAL_CURRENT) END AS CC_AMT_PAYMENT_TOTAL_CURRENT_MEAN,
    CASE WHEN count(AMT_PAYMENT_TOTAL_CURRENT) = 0 THEN 0 WHEN isnan(sum(AMT_PAYMENT_TOTAL_CURRENT)) THEN NULL ELSE sum(AMT_PAYMENT_TOTAL_CURRENT) END AS CC_AMT_PAYMENT_TOTAL_CURRENT_SUM,
    CASE WHEN isnan(var_samp(AMT_PAYMENT_TOTAL_CURRENT)) THEN NULL ELSE var_samp(AMT_PAYMENT_TOTAL_CURRENT) END AS CC_AMT_PAYMENT_TOTAL_CURRENT_VAR,
    min(AMT_RECEIVABLE_PRINCIPAL)::DOUBLE AS CC_AMT_RECEIVABLE_PRINCIPAL_MIN,
    max(AMT_RECEIVABLE_PRINCIPAL)::DOUBLE AS CC_AMT_RECEIVABLE_PRINCIPAL_MAX,
    CASE WHEN isnan(avg(AMT_RECEIVABLE_PRINCIPAL)) THEN NULL ELSE avg(AMT_RECEIVABLE_PRINCIPAL) END AS CC_AMT_RECEIVABLE_PRINCIPAL_MEAN,
    CASE WHEN count(AMT_RECEIVABLE_PRINCIPAL) = 0 THEN 0 WHEN isnan(sum(AMT_RECEIVABLE_PRINCIPAL)) THEN NULL ELSE sum(AMT_RECEIVABLE_PRINCIPAL) END AS CC_AMT_RECEIVABLE_PRINCIPAL_SUM,
    CASE WHEN isnan(var_samp(AMT_RECEIVABLE_PRINCIPAL)) THEN NULL ELSE var_samp(AMT_RECEIVABLE_PRINCIPAL) END AS CC_AMT_RECEIVABLE_PRINCIPAL_VAR,
    min(AMT_TOTAL_RECEIVABLE)::DOUBLE AS CC_AMT_TOTAL_RECEIVABLE_MIN,
    max(AMT_TOTAL_RECEIVABLE)::DOUBLE AS CC_AMT_TOTAL_RECEIVABLE_MAX,
    CASE WHEN isnan(avg(AMT_TOTAL_RECEIVABLE)) THEN NULL ELSE avg(AMT_TOTAL_RECEIVABLE) END AS CC_AMT_TOTAL_RECEIVABLE_MEAN,
    CASE WHEN count(AMT_TOTAL_RECEIVABLE) = 0 THEN 0 WHEN isnan(sum(AMT_TOTAL_RECEIVABLE)) THEN NULL ELSE sum(AMT_TOTAL_RECEIVABLE) END AS CC_AMT_TOTAL_RECEIVABLE_SUM,
    CASE WHEN isnan(var_samp(AMT_TOTAL_RECEIVABLE)) THEN NULL ELSE var_samp(AMT_TOTAL_RECEIVABLE) END AS CC_AMT_TOTAL_RECEIVABLE_VAR,
    min(CNT_DRAWINGS_ATM_CURRENT)::DOUBLE AS CC_CNT_DRAWINGS_ATM_CURRENT_MIN,
    max(CNT_DRAWINGS_ATM_CURRENT)::DOUBLE AS CC_CNT_DRAWINGS_ATM_CURRENT_MAX,
    CASE WHEN isnan(avg(CNT_DRAWINGS_ATM_CURRENT)) THEN NULL ELSE avg(CNT_DRAWINGS_ATM_CURRENT) END AS CC_CNT_DRAWINGS_ATM_CURRENT_MEAN,
    CASE WHEN count(CNT_DRAWINGS_ATM_CURRENT) = 0 THEN 0 WHEN isnan(sum(CNT_DRAWINGS_ATM_CURRENT)) THEN NULL ELSE sum(CNT_DRAWINGS_ATM_CURRENT) END AS CC_CNT_DRAWINGS_ATM_CURRENT_SUM,
    CASE WHEN isnan(var_samp(CNT_DRAWINGS_ATM_CURRENT)) THEN NULL ELSE var_samp(CNT_DRAWINGS_ATM_CURRENT) END AS CC_CNT_DRAWINGS_ATM_CURRENT_VAR,
    min(CNT_DRAWINGS_CURRENT)::DOUBLE AS CC_CNT_DRAWINGS_CURRENT_MIN,
    max(CNT_DRAWINGS_CURRENT)::DOUBLE AS CC_CNT_DRAWINGS_CURRENT_MAX,
    CASE WHEN isnan(avg(CNT_DRAWINGS_CURRENT)) THEN NULL ELSE avg(CNT_DRAWINGS_CURRENT) END AS CC_CNT_DRAWINGS_CURRENT_MEAN,
    CASE WHEN count(CNT_DRAWINGS_CURRENT) = 0 THEN 0 WHEN isnan(sum(CNT_DRAWINGS_CURRENT)) THEN NULL ELSE sum(CNT_DRAWINGS_CURRENT) END AS CC_CNT_DRAWINGS_CURRENT_SUM,
    CASE WHEN isnan(var_samp(CNT_DRAWINGS_CURRENT)) THEN NULL ELSE var_samp(CNT_DRAWINGS_CURRENT) END AS CC_CNT_DRAWINGS_CURRENT_VAR,
    min(CNT_INSTALMENT_MATURE_CUM)::DOUBLE AS CC_CNT_INSTALMENT_MATURE_CUM_MIN,
    max(CNT_INSTALMENT_MATURE_CUM)::DOUBLE AS CC_CNT_INSTALMENT_MATURE_CUM_MAX,
    CASE WHEN isnan(avg(CNT_INSTALMENT_MATURE_CUM)) THEN NULL ELSE avg(CNT_INSTALMENT_MATURE_CUM) END AS CC_CNT_INSTALMENT_MATURE_CUM_MEAN,
    CASE WHEN count(CNT_INSTALMENT_MATURE_CUM) = 0 THEN 0 WHEN isnan(sum(CNT_INSTALMENT_MATURE_CUM)) THEN NULL ELSE sum(CNT_INSTALMENT_MATURE_CUM) END AS CC_CNT_INSTALMENT_MATURE_CUM_SUM,
    CASE WHEN isnan(var_samp(CNT_INSTALMENT_MATURE_CUM)) THEN NULL ELSE var_samp(CNT_INSTALMENT_MATURE_CUM) END AS CC_CNT_INSTALMENT_MATURE_CUM_VAR,
    min(SK_DPD)::DOUBLE AS CC_SK_DPD_MIN,
    max(SK_DPD)::DOUBLE AS CC_SK_DPD_MAX,
    CASE WHEN isnan(avg(SK_DPD)) THEN NULL ELSE avg(SK_DPD) END AS CC_SK_DPD_MEAN,
    CASE WHEN count(SK_DPD) = 0 THEN 0 WHEN isnan(sum(SK_DPD)) THEN NULL ELSE sum(SK_DPD) END AS CC_SK_DPD_SUM,
    CASE WHEN isnan(var_samp(SK_DPD)) THEN NULL ELSE var_samp(SK_DPD) END AS CC_SK_DPD_VAR,
    min(SK_DPD_DEF)::DOUBLE AS CC_SK_DPD_DEF_MIN,
    max(SK_DPD_DEF)::DOUBLE AS CC_SK_DPD_DEF_MAX,
    CASE WHEN isnan(avg(SK_DPD_DEF)) THEN NULL ELSE avg(SK_DPD_DEF) END AS CC_SK_DPD_DEF_MEAN,
    CASE WHEN count(SK_DPD_DEF) = 0 THEN 0 WHEN isnan(sum(SK_DPD_DEF)) THEN NULL ELSE sum(SK_DPD_DEF) END AS CC_SK_DPD_DEF_SUM,
    CASE WHEN isnan(var_samp(SK_DPD_DEF)) THEN NULL ELSE var_samp(SK_DPD_DEF) END AS CC_SK_DPD_DEF_VAR,
    count(*) AS CC_COUNT
FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
