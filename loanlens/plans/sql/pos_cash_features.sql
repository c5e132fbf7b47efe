-- Point-of-sale and cash loan months rolled up per applicant.
SELECT
    SK_ID_CURR,
    max(MONTHS_BALANCE)::DOUBLE AS POS_MONTHS_BALANCE_MAX,
    avg(MONTHS_BALANCE)::DOUBLE AS POS_MONTHS_BALANCE_MEAN,
    count(*) AS POS_MONTHS_BALANCE_SIZE,
    max(SK_DPD)::DOUBLE AS POS_SK_DPD_MAX,
    avg(SK_DPD)::DOUBLE AS POS_SK_DPD_MEAN,
    max(SK_DPD_DEF)::DOUBLE AS POS_SK_DPD_DEF_MAX,
    avg(SK_DPD_DEF)::DOUBLE AS POS_SK_DPD_DEF_MEAN,
    count(*) AS POS_COUNT
FROM pos_cash_balance
WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
