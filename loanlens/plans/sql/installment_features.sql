-- Instalment payments rolled up per applicant; infinite ratios propagate, mixed signs give NULL.
WITH rows AS (
    SELECT SK_ID_CURR, NUM_INSTALMENT_VERSION, AMT_INSTALMENT, AMT_PAYMENT, DAYS_ENTRY_PAYMENT,
        CASE WHEN AMT_PAYMENT IS NULL OR AMT_INSTALMENT IS NULL THEN NULL
             WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT
             WHEN AMT_PAYMENT > 0 THEN 'inf'::DOUBLE WHEN AMT_PAYMENT < 0 THEN '-inf'::DOUBLE END AS pp,
        AMT_INSTALMENT - AMT_PAYMENT AS pd,
        coalesce(greatest(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT, 0), 0)::DOUBLE AS dpd,
        coalesce(greatest(DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT, 0), 0)::DOUBLE AS dbd
    FROM installments_payments
    WHERE SK_ID_CURR IS NOT NULL
)
SELECT
    SK_ID_CURR,
    count(DISTINCT NUM_INSTALMENT_VERSION) AS INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE,
    max(dpd) AS INSTAL_DPD_MAX, avg(dpd) AS INSTAL_DPD_MEAN, coalesce(sum(dpd), 0) AS INSTAL_DPD_SUM,
    max(dbd) AS INSTAL_DBD_MAX, avg(dbd) AS INSTAL_DBD_MEAN, coalesce(sum(dbd), 0) AS INSTAL_DBD_SUM,
    max(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MAX, avg(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MEAN,
    coalesce(sum(AMT_INSTALMENT), 0) AS INSTAL_AMT_INSTALMENT_SUM,
    max(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MAX, avg(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MEAN,
    coalesce(sum(DAYS_ENTRY_PAYMENT), 0) AS INSTAL_DAYS_ENTRY_PAYMENT_SUM,
    max(pp) AS INSTAL_PAYMENT_PERC_MAX,
    CASE WHEN isnan(avg(pp)) THEN NULL ELSE avg(pp) END AS INSTAL_PAYMENT_PERC_MEAN,
    CASE WHEN count(pp) = 0 THEN 0 WHEN isnan(sum(pp)) THEN NULL ELSE sum(pp) END AS INSTAL_PAYMENT_PERC_SUM,
    CASE WHEN isnan(var_samp(pp)) THEN NULL ELSE var_samp(pp) END AS INSTAL_PAYMENT_PERC_VAR,
    max(pd) AS INSTAL_PAYMENT_DIFF_MAX, avg(pd) AS INSTAL_PAYMENT_DIFF_MEAN,
    coalesce(sum(pd), 0) AS INSTAL_PAYMENT_DIFF_SUM, var_samp(pd) AS INSTAL_PAYMENT_DIFF_VAR,
    min(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MIN, max(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MAX,
    avg(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MEAN, coalesce(sum(AMT_PAYMENT), 0) AS INSTAL_AMT_PAYMENT_SUM,
    count(*) AS INSTAL_COUNT
FROM rows
GROUP BY SK_ID_CURR
