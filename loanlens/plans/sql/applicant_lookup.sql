-- Each applicant named in scoring requests: where it is found, its label and its distinct request count.
WITH named AS (
    SELECT SK_ID_CURR, count(DISTINCT REQUEST_ID) AS n_requests FROM score_requests GROUP BY 1
)
SELECT n.SK_ID_CURR,
       CASE WHEN t.SK_ID_CURR IS NOT NULL THEN 'train' WHEN s.SK_ID_CURR IS NOT NULL THEN 'test' END AS found_in,
       CAST(t.TARGET AS INTEGER) AS TARGET, n.n_requests
FROM named n
LEFT JOIN application_train t ON t.SK_ID_CURR = n.SK_ID_CURR
LEFT JOIN application_test s ON s.SK_ID_CURR = n.SK_ID_CURR
