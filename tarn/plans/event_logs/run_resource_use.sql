WITH RECURSIVE {{log_events}}, owners AS (SELECT log_id, stage_id, min(job_id) AS job_id FROM job_stages GROUP BY ALL)
SELECT run_id, transform_name, runs.status, count(DISTINCT (log_id, job_id)) AS jobs, count(task_id) AS tasks,
       coalesce(sum(run_ms), 0)::BIGINT AS run_ms, coalesce(sum(cpu_ns), 0)::BIGINT AS cpu_ns,
       coalesce(sum(input_bytes), 0)::BIGINT AS input_bytes, coalesce(sum(spill_bytes), 0)::BIGINT AS spill_bytes
FROM (SELECT DISTINCT run_id, transform_name, status FROM transform_runs) runs JOIN job_starts ON job_group = run_id
LEFT JOIN owners USING (log_id, job_id) LEFT JOIN (FROM tasks WHERE ended) USING (log_id, stage_id)
GROUP BY ALL
