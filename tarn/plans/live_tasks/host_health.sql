WITH {{polled_tasks}}, medians AS (
    SELECT app_id, stage_id, stage_attempt, status, list(run_ms ORDER BY run_ms)[count(*) // 2 + 1] AS median_ms
    FROM tasks WHERE status = 'SUCCESS' AND run_ms IS NOT NULL GROUP BY ALL HAVING median_ms > 0
)
SELECT host, count(*) AS tasks, count(DISTINCT app_id) AS apps, count(*) FILTER (status = 'FAILED') AS failed,
       failed / count(*) AS failure_rate, avg(run_ms / median_ms) AS mean_slowdown,
       count(*) FILTER (run_ms / median_ms > 3) AS stragglers
FROM tasks LEFT JOIN medians USING (app_id, stage_id, stage_attempt, status) GROUP BY host
