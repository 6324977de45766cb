WITH requests AS (
    SELECT DISTINCT *, logged_at > requested_at + INTERVAL 10 MINUTE AS is_late,
           time_bucket(INTERVAL 10 SECOND, requested_at) AS window_start
    FROM api_requests
)
SELECT request_id, user_id, window_start,
       CASE WHEN is_late THEN 'late' WHEN row_number() OVER queue <= 3 THEN 'allowed' ELSE 'denied' END AS verdict
FROM requests
WINDOW queue AS (PARTITION BY user_id, window_start, is_late ORDER BY requested_at, request_id)
