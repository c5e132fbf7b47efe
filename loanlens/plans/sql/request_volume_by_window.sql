-- Hourly requests, rows and late requests per channel, computed in one batch over the whole log.
WITH req AS (
    SELECT REQUEST_ID, min(RECEIVED_AT) AS first_received_at FROM score_requests GROUP BY 1
)
SELECT CAST(time_bucket(INTERVAL '1 hour', s.REQUESTED_AT) AS TIMESTAMP) AS window_start, s.CHANNEL,
       count(DISTINCT s.REQUEST_ID) AS n_requests, count(*) AS n_rows,
       count(DISTINCT CASE WHEN q.first_received_at > s.REQUESTED_AT + INTERVAL 1 HOUR THEN s.REQUEST_ID END) AS n_late
FROM score_requests s JOIN req q USING (REQUEST_ID)
WHERE s.REQUESTED_AT IS NOT NULL AND s.REQUEST_ID IS NOT NULL
GROUP BY 1, 2
