WITH RECURSIVE {{log_events}}
SELECT log_id, executor_id, a.host, removed_ms, remove_reason, removed_ms - added_ms AS lifetime_ms,
       count(task_id) AS failed_tasks, count(*) FILTER (reason IN ('ExecutorLostFailure', 'Resubmitted')) AS lost_tasks,
       count(DISTINCT stage_id) AS stages_hit, coalesce(sum(finish_ms - launch_ms), 0)::BIGINT AS wasted_ms
FROM executors_removed LEFT JOIN executors_added a USING (log_id, executor_id)
LEFT JOIN (FROM tasks WHERE status = 'FAILED') USING (log_id, executor_id)
GROUP BY ALL
