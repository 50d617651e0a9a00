WITH RECURSIVE {{log_events}}, task_time AS (
    SELECT log_id, max(finish_ms) AS last_finish_ms, sum(finish_ms - launch_ms) AS busy,
           sum(finish_ms - launch_ms) FILTER (status <> 'SUCCESS') AS wasted
    FROM tasks WHERE ended AND finish_ms >= launch_ms GROUP BY log_id
)
SELECT log_id, count(*) AS executors,
       sum(total_cores * greatest(coalesce(removed_ms, end_ms, last_finish_ms) - added_ms, 0))::BIGINT AS held_ms,
       coalesce(busy, 0)::BIGINT AS busy_ms, coalesce(wasted, 0)::BIGINT AS wasted_ms,
       busy_ms / nullif(held_ms, 0) AS utilization
FROM executors_added LEFT JOIN executors_removed USING (log_id, executor_id)
LEFT JOIN app_ends USING (log_id) LEFT JOIN task_time USING (log_id)
WHERE total_cores IS NOT NULL AND added_ms IS NOT NULL
GROUP BY log_id, busy, wasted
