WITH RECURSIVE {{log_events}}, slow_jobs AS (
    SELECT log_id, job_id, completed_ms - submitted_ms AS job_ms FROM job_starts JOIN job_ends USING (log_id, job_id)
    WHERE job_ms IS NOT NULL QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY job_ms DESC, job_id) = 1
), slow_stages AS (
    SELECT log_id, stage_id, stage_attempt, completed_ms - submitted_ms AS stage_ms
    FROM slow_jobs JOIN job_stages USING (log_id, job_id) JOIN stage_events USING (log_id, stage_id)
    WHERE completed AND stage_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY stage_ms DESC, stage_id, stage_attempt) = 1
), stage_tasks AS (
    SELECT * FROM tasks SEMI JOIN slow_stages USING (log_id, stage_id, stage_attempt)
), slow_tasks AS (
    SELECT log_id, first({id: task_id, executor: executor_id, host: host} ORDER BY run_ms DESC, task_id) AS task,
           max(run_ms) AS max_run_ms, list(run_ms ORDER BY run_ms)[count(*) // 2 + 1] AS median_run_ms
    FROM stage_tasks WHERE status = 'SUCCESS' AND run_ms IS NOT NULL GROUP BY log_id
)
SELECT log_id, job_id, job_ms, stage_id, stage_attempt, stage_ms, task.id AS task_id, task.executor AS executor_id,
       task.host AS host, max_run_ms, median_run_ms, max_run_ms / nullif(median_run_ms, 0) AS skew_ratio,
       CASE WHEN log_id IN (SELECT log_id FROM stage_tasks WHERE reason = 'ExecutorLostFailure') THEN 'lost_executor'
            WHEN skew_ratio > 3 THEN 'skew' ELSE 'other' END AS cause
FROM slow_jobs LEFT JOIN slow_stages USING (log_id) LEFT JOIN slow_tasks USING (log_id)
