WITH RECURSIVE requests AS (SELECT DISTINCT request_id, user_id, requested_at FROM api_requests),
numbered AS (
    SELECT *, floor(epoch_us(requested_at) / 1000)::BIGINT AS tick,
           row_number() OVER (PARTITION BY user_id ORDER BY requested_at, request_id) AS n
    FROM requests
),
walk AS (
    SELECT user_id, n, request_id, true AS allowed, [tick] AS admitted FROM numbered WHERE n = 1
    UNION ALL
    SELECT r.user_id, r.n, r.request_id, coalesce(w.admitted[3] <= r.tick - 10000, true) AS is_free,
           CASE WHEN is_free THEN list_prepend(r.tick, w.admitted[1:2]) ELSE w.admitted END
    FROM walk w JOIN numbered r ON r.user_id = w.user_id AND r.n = w.n + 1
)
SELECT r.*, row_number() OVER queue <= 3 AS fixed_allowed, allowed AS sliding_allowed
FROM requests r JOIN walk USING (request_id)
WINDOW queue AS (
    PARTITION BY r.user_id, time_bucket(INTERVAL 10 SECOND, requested_at) ORDER BY requested_at, request_id)
