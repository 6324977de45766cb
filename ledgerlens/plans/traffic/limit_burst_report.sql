WITH requests AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, requested_at) AS window_start,
           row_number() OVER (PARTITION BY user_id, window_start ORDER BY requested_at, request_id) <= 3 AS admitted
    FROM (SELECT DISTINCT * FROM api_requests)
),
bursts AS (
    SELECT *, count(*) FILTER (admitted) OVER (
        PARTITION BY user_id ORDER BY epoch_us(requested_at) RANGE 9999999 PRECEDING) AS burst
    FROM requests
)
SELECT user_id, count(*) AS requests, count(*) FILTER (NOT admitted) AS denied,
       count(DISTINCT window_start) FILTER (NOT admitted) AS throttled_windows, max(burst)::INT AS peak_burst
FROM bursts
GROUP BY user_id
