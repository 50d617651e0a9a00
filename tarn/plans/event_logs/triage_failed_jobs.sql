WITH RECURSIVE {{log_events}}, culprits AS (
    SELECT log_id, job_id, stage_id, stage_attempt FROM job_stages JOIN stage_events USING (log_id, stage_id)
    WHERE completed AND failure_reason IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id, job_id ORDER BY line_no DESC) = 1
), failures AS (
    SELECT *, coalesce(class_name, reason) AS cause,
           count(cause) OVER (PARTITION BY log_id, stage_id, stage_attempt, cause) AS frequency
    FROM tasks WHERE status = 'FAILED'
)
SELECT log_id, job_id, regexp_extract(message, '^[^\n]*') AS message, stage_id, stage_attempt,
       count(task_id) AS failed_tasks, count(DISTINCT host) AS failed_hosts,
       first(cause ORDER BY frequency DESC, cause) AS top_cause
FROM job_ends LEFT JOIN culprits USING (log_id, job_id) LEFT JOIN failures USING (log_id, stage_id, stage_attempt)
WHERE result = 'JobFailed' GROUP BY ALL
