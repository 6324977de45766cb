WITH events AS (
    SELECT queue_name, pushed_at AS happened_at, 1 AS pushes, 0 AS pops FROM task_queue
    UNION ALL
    SELECT queue_name, greatest(popped_at, pushed_at), 0, 1 FROM task_queue WHERE popped_at IS NOT NULL
)
SELECT queue_name, date_trunc('hour', happened_at) AS hour_start,
       sum(pushes)::BIGINT AS pushed, sum(pops)::BIGINT AS consumed,
       (sum(sum(pushes - pops)) OVER (PARTITION BY queue_name ORDER BY hour_start))::BIGINT AS backlog
FROM events
GROUP BY queue_name, hour_start
