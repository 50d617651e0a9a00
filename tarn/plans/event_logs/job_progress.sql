WITH RECURSIVE {{log_events}}, jobs AS (
    SELECT log_id, job_id, submitted_ms, completed_ms, len(stage_ids) AS stages,
           CASE WHEN job_ends.job_id IS NULL THEN 'running' WHEN result = 'JobSucceeded' THEN 'succeeded'
                WHEN result = 'JobFailed' THEN 'failed' ELSE 'unknown' END AS status
    FROM job_starts LEFT JOIN job_ends USING (log_id, job_id)
), attempts AS (
    SELECT * FROM stage_events
    QUALIFY row_number() OVER (PARTITION BY log_id, stage_id, stage_attempt ORDER BY completed DESC) = 1
), own_attempts AS (
    SELECT log_id, job_id, stage_id, stage_attempt, completed, failure_reason
    FROM jobs j JOIN job_stages USING (log_id, job_id) JOIN attempts a USING (log_id, stage_id)
    WHERE coalesce(a.submitted_ms >= j.submitted_ms, true) AND coalesce(a.submitted_ms <= j.completed_ms, true)
), stage_counts AS (
    SELECT log_id, job_id, count(DISTINCT stage_id) AS begun, count(*) FILTER (NOT completed) AS active,
           count(*) FILTER (completed AND failure_reason IS NULL) AS complete,
           count(*) FILTER (completed AND failure_reason IS NOT NULL) AS broken
    FROM own_attempts GROUP BY ALL
), task_counts AS (
    SELECT log_id, job_id,
           count(*) FILTER (status = 'RUNNING') AS running, count(*) FILTER (status = 'SUCCESS') AS succeeded,
           count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'KILLED') AS killed
    FROM own_attempts JOIN tasks USING (log_id, stage_id, stage_attempt) GROUP BY ALL
)
SELECT log_id, job_id, status,
       coalesce(active, 0) AS active_stages, coalesce(complete, 0) AS complete_stages,
       coalesce(broken, 0) AS failed_stages,
       if(status = 'running', stages - coalesce(begun, 0), 0) AS pending_stages,
       if(status = 'running', 0, stages - coalesce(begun, 0)) AS skipped_stages,
       coalesce(running, 0) AS running_tasks, coalesce(succeeded, 0) AS succeeded_tasks,
       coalesce(failed, 0) AS failed_tasks, coalesce(killed, 0) AS killed_tasks
FROM jobs LEFT JOIN stage_counts USING (log_id, job_id) LEFT JOIN task_counts USING (log_id, job_id)
