WITH RECURSIVE {{log_events}}
SELECT log_id, job_id,
       CASE WHEN job_ends.job_id IS NULL THEN 'running' WHEN result = 'JobSucceeded' THEN 'succeeded'
            WHEN result = 'JobFailed' THEN 'failed' ELSE 'unknown' END AS status,
       submitted_ms, completed_ms, completed_ms - submitted_ms AS duration_ms, stage_ids,
       try_cast(regexp_extract(execution_text, '^[+-]?\d+$') AS BIGINT) AS execution_id, job_group, job_tags
FROM job_starts LEFT JOIN job_ends USING (log_id, job_id)
