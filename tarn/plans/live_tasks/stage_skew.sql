WITH {{polled_tasks}}, timed AS (
    SELECT *, coalesce(input_bytes, 0) + coalesce(shuffle_read_bytes, 0) AS volume
    FROM tasks WHERE status = 'SUCCESS' AND run_ms IS NOT NULL
)
SELECT app_id, stage_id, stage_attempt, count(*) AS tasks, list(run_ms ORDER BY run_ms)[count(*) // 2 + 1] AS median_ms,
       list(run_ms ORDER BY run_ms)[95 * count(*) // 100 + 1] AS p95_ms, max(run_ms) AS max_ms,
       max_ms / median_ms AS skew_ratio, first(task_id ORDER BY run_ms DESC, task_id) AS task_id,
       first(host ORDER BY run_ms DESC, task_id) AS host,
       first(volume ORDER BY run_ms DESC, task_id) > 3 * list(volume ORDER BY volume)[count(*) // 2 + 1] AS data_skew
FROM timed GROUP BY app_id, stage_id, stage_attempt HAVING median_ms > 0 AND max_ms > 3 * median_ms
