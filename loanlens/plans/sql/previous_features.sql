-- Earlier applications rolled up per applicant: all, approved and refused (numeric measures).
WITH p AS (
    SELECT *, CASE WHEN AMT_APPLICATION IS NULL OR AMT_CREDIT IS NULL THEN NULL
                   WHEN AMT_CREDIT <> 0 THEN AMT_APPLICATION / AMT_CREDIT
                   WHEN AMT_APPLICATION > 0 THEN 'inf'::DOUBLE WHEN AMT_APPLICATION < 0 THEN '-inf'::DOUBLE
              END AS APP_CREDIT_PERC
    FROM previous_application WHERE SK_ID_CURR IS NOT NULL
)
SELECT
    SK_ID_CURR,
    min(AMT_ANNUITY)::DOUBLE AS PREV_AMT_ANNUITY_MIN,
    max(AMT_ANNUITY)::DOUBLE AS PREV_AMT_ANNUITY_MAX,
    CASE WHEN isnan(avg(AMT_ANNUITY)) THEN NULL ELSE avg(AMT_ANNUITY) END AS PREV_AMT_ANNUITY_MEAN,
    min(AMT_APPLICATION)::DOUBLE AS PREV_AMT_APPLICATION_MIN,
    max(AMT_APPLICATION)::DOUBLE AS PREV_AMT_APPLICATION_MAX,
    CASE WHEN isnan(avg(AMT_APPLICATION)) THEN NULL ELSE avg(AMT_APPLICATION) END AS PREV_AMT_APPLICATION_MEAN,
    min(AMT_CREDIT)::DOUBLE AS PREV_AMT_CREDIT_MIN,
    max(AMT_CREDIT)::DOUBLE AS PREV_AMT_CREDIT_MAX,
    CASE WHEN isnan(avg(AMT_CREDIT)) THEN NULL ELSE avg(AMT_CREDIT) END AS PREV_AMT_CREDIT_MEAN,
    min(APP_CREDIT_PERC)::DOUBLE AS PREV_APP_CREDIT_PERC_MIN,
    max(APP_CREDIT_PERC)::DOUBLE AS PREV_APP_CREDIT_PERC_MAX,
    CASE WHEN isnan(avg(APP_CREDIT_PERC)) THEN NULL ELSE avg(APP_CREDIT_PERC) END AS PREV_APP_CREDIT_PERC_MEAN,
    CASE WHEN isnan(var_samp(APP_CREDIT_PERC)) THEN NULL ELSE var_samp(APP_CREDIT_PERC) END AS PREV_APP_CREDIT_PERC_VAR,
    min(AMT_DOWN_PAYMENT)::DOUBLE AS PREV_AMT_DOWN_PAYMENT_MIN,
    max(AMT_DOWN_PAYMENT)::DOUBLE AS PREV_AMT_DOWN_PAYMENT_MAX,
    CASE WHEN isnan(avg(AMT_DOWN_PAYMENT)) THEN NULL ELSE avg(AMT_DOWN_PAYMENT) END AS PREV_AMT_DOWN_PAYMENT_MEAN,
    min(AMT_GOODS_PRICE)::DOUBLE AS PREV_AMT_GOODS_PRICE_MIN,
    max(AMT_GOODS_PRICE)::DOUBLE AS PREV_AMT_GOODS_PRICE_MAX,
    CASE WHEN isnan(avg(AMT_GOODS_PRICE)) THEN NULL ELSE avg(AMT_GOODS_PRICE) END AS PREV_AMT_GOODS_PRICE_MEAN,
    min(HOUR_APPR_PROCESS_START)::DOUBLE AS PREV_HOUR_APPR_PROCESS_START_MIN,
    max(HOUR_APPR_PROCESS_START)::DOUBLE AS PREV_HOUR_APPR_PROCESS_START_MAX,
    CASE WHEN isnan(avg(HOUR_APPR_PROCESS_START)) THEN NULL ELSE avg(HOUR_APPR_PROCESS_START) END AS PREV_HOUR_APPR_PROCESS_START_MEAN,
    min(RATE_DOWN_PAYMENT)::DOUBLE AS PREV_RATE_DOWN_PAYMENT_MIN,
    max(RATE_DOWN_PAYMENT)::DOUBLE AS PREV_RATE_DOWN_PAYMENT_MAX,
    CASE WHEN isnan(avg(RATE_DOWN_PAYMENT)) THEN NULL ELSE avg(RATE_DOWN_PAYMENT) END AS PREV_RATE_DOWN_PAYMENT_MEAN,
    min(DAYS_DECISION)::DOUBLE AS PREV_DAYS_DECISION_MIN,
    max(DAYS_DECISION)::DOUBLE AS PREV_DAYS_DECISION_MAX,
    CASE WHEN isnan(avg(DAYS_DECISION)) THEN NULL ELSE avg(DAYS_DECISION) END AS PREV_DAYS_DECISION_MEAN,
    CASE WHEN isnan(avg(CNT_PAYMENT)) THEN NULL ELSE avg(CNT_PAYMENT) END AS PREV_CNT_PAYMENT_MEAN,
    CASE WHEN count(CNT_PAYMENT) = 0 THEN 0 WHEN isnan(sum(CNT_PAYMENT)) THEN NULL ELSE sum(CNT_PAYMENT) END AS PREV_CNT_PAYMENT_SUM,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_ANNUITY END)::DOUBLE END AS APPROVED_AMT_ANNUITY_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_ANNUITY END)::DOUBLE END AS APPROVED_AMT_ANNUITY_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_ANNUITY END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_ANNUITY END) END END AS APPROVED_AMT_ANNUITY_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_APPLICATION END)::DOUBLE END AS APPROVED_AMT_APPLICATION_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_APPLICATION END)::DOUBLE END AS APPROVED_AMT_APPLICATION_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_APPLICATION END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_APPLICATION END) END END AS APPROVED_AMT_APPLICATION_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_CREDIT END)::DOUBLE END AS APPROVED_AMT_CREDIT_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_CREDIT END)::DOUBLE END AS APPROVED_AMT_CREDIT_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_CREDIT END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_CREDIT END) END END AS APPROVED_AMT_CREDIT_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN APP_CREDIT_PERC END)::DOUBLE END AS APPROVED_APP_CREDIT_PERC_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN APP_CREDIT_PERC END)::DOUBLE END AS APPROVED_APP_CREDIT_PERC_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN APP_CREDIT_PERC END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN APP_CREDIT_PERC END) END END AS APPROVED_APP_CREDIT_PERC_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(var_samp(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN APP_CREDIT_PERC END)) THEN NULL ELSE var_samp(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN APP_CREDIT_PERC END) END END AS APPROVED_APP_CREDIT_PERC_VAR,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_DOWN_PAYMENT END)::DOUBLE END AS APPROVED_AMT_DOWN_PAYMENT_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_DOWN_PAYMENT END)::DOUBLE END AS APPROVED_AMT_DOWN_PAYMENT_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_DOWN_PAYMENT END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_DOWN_PAYMENT END) END END AS APPROVED_AMT_DOWN_PAYMENT_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_GOODS_PRICE END)::DOUBLE END AS APPROVED_AMT_GOODS_PRICE_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_GOODS_PRICE END)::DOUBLE END AS APPROVED_AMT_GOODS_PRICE_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_GOODS_PRICE END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN AMT_GOODS_PRICE END) END END AS APPROVED_AMT_GOODS_PRICE_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN HOUR_APPR_PROCESS_START END)::DOUBLE END AS APPROVED_HOUR_APPR_PROCESS_START_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN HOUR_APPR_PROCESS_START END)::DOUBLE END AS APPROVED_HOUR_APPR_PROCESS_START_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN HOUR_APPR_PROCESS_START END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN HOUR_APPR_PROCESS_START END) END END AS APPROVED_HOUR_APPR_PROCESS_START_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN RATE_DOWN_PAYMENT END)::DOUBLE END AS APPROVED_RATE_DOWN_PAYMENT_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN RATE_DOWN_PAYMENT END)::DOUBLE END AS APPROVED_RATE_DOWN_PAYMENT_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN RATE_DOWN_PAYMENT END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN RATE_DOWN_PAYMENT END) END END AS APPROVED_RATE_DOWN_PAYMENT_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN DAYS_DECISION END)::DOUBLE END AS APPROVED_DAYS_DECISION_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN DAYS_DECISION END)::DOUBLE END AS APPROVED_DAYS_DECISION_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN DAYS_DECISION END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN DAYS_DECISION END) END END AS APPROVED_DAYS_DECISION_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN CNT_PAYMENT END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN CNT_PAYMENT END) END END AS APPROVED_CNT_PAYMENT_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') > 0 THEN CASE WHEN count(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN CNT_PAYMENT END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN CNT_PAYMENT END)) THEN NULL ELSE sum(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN CNT_PAYMENT END) END END AS APPROVED_CNT_PAYMENT_SUM,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_ANNUITY END)::DOUBLE END AS REFUSED_AMT_ANNUITY_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_ANNUITY END)::DOUBLE END AS REFUSED_AMT_ANNUITY_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_ANNUITY END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_ANNUITY END) END END AS REFUSED_AMT_ANNUITY_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_APPLICATION END)::DOUBLE END AS REFUSED_AMT_APPLICATION_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_APPLICATION END)::DOUBLE END AS REFUSED_AMT_APPLICATION_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_APPLICATION END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_APPLICATION END) END END AS REFUSED_AMT_APPLICATION_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_CREDIT END)::DOUBLE END AS REFUSED_AMT_CREDIT_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_CREDIT END)::DOUBLE END AS REFUSED_AMT_CREDIT_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_CREDIT END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_CREDIT END) END END AS REFUSED_AMT_CREDIT_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN APP_CREDIT_PERC END)::DOUBLE END AS REFUSED_APP_CREDIT_PERC_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN APP_CREDIT_PERC END)::DOUBLE END AS REFUSED_APP_CREDIT_PERC_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN APP_CREDIT_PERC END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN APP_CREDIT_PERC END) END END AS REFUSED_APP_CREDIT_PERC_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(var_samp(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN APP_CREDIT_PERC END)) THEN NULL ELSE var_samp(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN APP_CREDIT_PERC END) END END AS REFUSED_APP_CREDIT_PERC_VAR,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_DOWN_PAYMENT END)::DOUBLE END AS REFUSED_AMT_DOWN_PAYMENT_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_DOWN_PAYMENT END)::DOUBLE END AS REFUSED_AMT_DOWN_PAYMENT_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_DOWN_PAYMENT END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_DOWN_PAYMENT END) END END AS REFUSED_AMT_DOWN_PAYMENT_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_GOODS_PRICE END)::DOUBLE END AS REFUSED_AMT_GOODS_PRICE_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_GOODS_PRICE END)::DOUBLE END AS REFUSED_AMT_GOODS_PRICE_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_GOODS_PRICE END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN AMT_GOODS_PRICE END) END END AS REFUSED_AMT_GOODS_PRICE_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN HOUR_APPR_PROCESS_START END)::DOUBLE END AS REFUSED_HOUR_APPR_PROCESS_START_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN HOUR_APPR_PROCESS_START END)::DOUBLE END AS REFUSED_HOUR_APPR_PROCESS_START_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN HOUR_APPR_PROCESS_START END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN HOUR_APPR_PROCESS_START END) END END AS REFUSED_HOUR_APPR_PROCESS_START_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN RATE_DOWN_PAYMENT END)::DOUBLE END AS REFUSED_RATE_DOWN_PAYMENT_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN RATE_DOWN_PAYMENT END)::DOUBLE END AS REFUSED_RATE_DOWN_PAYMENT_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN RATE_DOWN_PAYMENT END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN RATE_DOWN_PAYMENT END) END END AS REFUSED_RATE_DOWN_PAYMENT_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN min(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN DAYS_DECISION END)::DOUBLE END AS REFUSED_DAYS_DECISION_MIN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN max(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN DAYS_DECISION END)::DOUBLE END AS REFUSED_DAYS_DECISION_MAX,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN DAYS_DECISION END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN DAYS_DECISION END) END END AS REFUSED_DAYS_DECISION_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN isnan(avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN CNT_PAYMENT END)) THEN NULL ELSE avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN CNT_PAYMENT END) END END AS REFUSED_CNT_PAYMENT_MEAN,
    CASE WHEN count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') > 0 THEN CASE WHEN count(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN CNT_PAYMENT END) = 0 THEN 0 WHEN isnan(sum(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN CNT_PAYMENT END)) THEN NULL ELSE sum(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN CNT_PAYMENT END) END END AS REFUSED_CNT_PAYMENT_SUM
FROM p GROUP BY SK_ID_CURR
