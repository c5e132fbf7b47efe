-- Payments of each loan against its schedule; for every payment day, what was paid up to its end.
WITH clean AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT)
    FROM installments_payments WHERE DAYS_INSTALMENT IS NOT NULL AND AMT_INSTALMENT IS NOT NULL
),
due AS (
    SELECT row_number() OVER () AS id, SK_ID_CURR, SK_ID_PREV, DAYS_INSTALMENT, AMT_INSTALMENT, pays
    FROM (
        SELECT SK_ID_CURR, SK_ID_PREV, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,
               list({'d': DAYS_ENTRY_PAYMENT, 'a': AMT_PAYMENT})
                   FILTER (WHERE DAYS_ENTRY_PAYMENT IS NOT NULL AND AMT_PAYMENT IS NOT NULL) AS pays
        FROM clean GROUP BY ALL
    )
),
judged AS (
    SELECT *, coalesce(len(pays), 0) AS n, coalesce(list_sum([p.a FOR p IN pays]), 0) AS paid,
           CASE WHEN AMT_INSTALMENT <= 0 THEN DAYS_INSTALMENT
                ELSE list_min([p.d FOR p IN pays IF list_sum([q.a FOR q IN pays IF q.d <= p.d]) >= AMT_INSTALMENT - 0.001])
           END - DAYS_INSTALMENT AS late
    FROM due
)
SELECT SK_ID_CURR, SK_ID_PREV, count(*) AS n_instalments, count(*) FILTER (WHERE n > 1) AS n_split,
       count(*) FILTER (WHERE late > 0) AS n_late, count(*) FILTER (WHERE late IS NULL) AS n_unsettled,
       greatest(coalesce(max(late), 0), 0) AS max_days_late, sum(AMT_INSTALMENT) AS amt_due, sum(paid) AS amt_paid,
       coalesce(sum(AMT_INSTALMENT - paid) FILTER (WHERE late IS NULL), 0) AS amt_short
FROM judged GROUP BY ALL
