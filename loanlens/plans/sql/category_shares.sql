-- Share of each cleaned category of every history string column, per applicant.
WITH long AS (
    SELECT SK_ID_CURR, 'bureau' AS source, 'CREDIT_ACTIVE' AS column_name, translate(CREDIT_ACTIVE, ' /-,:', '_____') AS category FROM bureau
    UNION ALL
    SELECT SK_ID_CURR, 'bureau' AS source, 'CREDIT_CURRENCY' AS column_name, translate(CREDIT_CURRENCY, ' /-,:', '_____') AS category FROM bureau
    UNION ALL
    SELECT SK_ID_CURR, 'bureau' AS source, 'CREDIT_TYPE' AS column_name, translate(CREDIT_TYPE, ' /-,:', '_____') AS category FROM bureau
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application' AS source, 'NAME_CONTRACT_TYPE' AS column_name, translate(NAME_CONTRACT_TYPE, ' /-,:', '_____') AS category FROM previous_application
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application' AS source, 'WEEKDAY_APPR_PROCESS_START' AS column_name, translate(WEEKDAY_APPR_PROCESS_START, ' /-,:', '_____') AS category FROM previous_application
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application' AS source, 'FLAG_LAST_APPL_PER_CONTRACT' AS column_name, translate(FLAG_LAST_APPL_PER_CONTRACT, ' /-,:', '_____') AS category FROM previous_application
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application' AS source, 'NAME_CASH_LOAN_PURPOSE' AS column_name, translate(NAME_CASH_LOAN_PURPOSE, ' /-,:', '_____') AS category FROM previous_application
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application' AS source, 'NAME_CONTRACT_STATUS' AS column_name, translate(NAME_CONTRACT_STATUS, ' /-,:', '_____') AS category FROM previous_application
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application' AS source, 'NAME_PAYMENT_TYPE' AS column_name, translate(NAME_PAYMENT_TYPE, ' /-,:', '_____') AS category FROM previous_application
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application' AS source, 'CODE_REJECT_REASON' AS column_name, translate(CODE_REJECT_REASON, ' /-,:', '_____') AS category FROM previous_application
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application' AS source, 'NAME_CLIENT_TYPE' AS column_name, translate(NAME_CLIENT_TYPE, ' /-,:', '_____') AS category FROM previous_application
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application' AS source, 'NAME_PORTFOLIO' AS column_name, translate(NAME_PORTFOLIO, ' /-,:', '_____') AS category FROM previous_application
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application' AS source, 'CHANNEL_TYPE' AS column_name, translate(CHANNEL_TYPE, ' /-,:', '_____') AS category FROM previous_application
    UNION ALL
    SELECT SK_ID_CURR, 'previous_application' AS source, 'NAME_YIELD_GROUP' AS column_name, translate(NAME_YIELD_GROUP, ' /-,:', '_____') AS category FROM previous_application
    UNION ALL
    SELECT SK_ID_CURR, 'pos_cash_balance' AS source, 'NAME_CONTRACT_STATUS' AS column_name, translate(NAME_CONTRACT_STATUS, ' /-,:', '_____') AS category FROM pos_cash_balance
    UNION ALL
    SELECT SK_ID_CURR, 'credit_card_balance' AS source, 'NAME_CONTRACT_STATUS' AS column_name, translate(NAME_CONTRACT_STATUS, ' /-,:', '_____') AS category FROM credit_card_balance
), counted AS (
    SELECT SK_ID_CURR, source, column_name, category, count(*) AS n
    FROM long WHERE SK_ID_CURR IS NOT NULL GROUP BY 1, 2, 3, 4
), flat AS (
    SELECT SK_ID_CURR, source, column_name, category,
           n / sum(n) OVER (PARTITION BY SK_ID_CURR, source, column_name) AS share
    FROM counted
), credit AS (
    SELECT SK_ID_BUREAU, translate(STATUS, ' /-,:', '_____') AS category,
           count(*) / sum(count(*)) OVER (PARTITION BY SK_ID_BUREAU) AS share
    FROM bureau_balance GROUP BY 1, 2
), owned AS (
    SELECT b.SK_ID_CURR, c.SK_ID_BUREAU, c.category, c.share
    FROM credit c JOIN bureau b ON b.SK_ID_BUREAU = c.SK_ID_BUREAU
), balance AS (
    SELECT o.SK_ID_CURR, 'bureau_balance' AS source, 'STATUS' AS column_name, o.category,
           sum(o.share) / any_value(n.n_credits) AS share
    FROM owned o JOIN (SELECT SK_ID_CURR, count(DISTINCT SK_ID_BUREAU) AS n_credits FROM owned GROUP BY 1) n
      ON o.SK_ID_CURR = n.SK_ID_CURR
    GROUP BY o.SK_ID_CURR, o.category
)
SELECT * FROM flat
UNION ALL
SELECT * FROM balance
