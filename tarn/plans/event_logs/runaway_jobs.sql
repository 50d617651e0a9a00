WITH RECURSIVE {{log_events}}, clocks AS (
    SELECT log_id, max(time) AS clock
    FROM (SELECT log_id, submitted_ms AS time FROM job_starts
          UNION ALL SELECT log_id, unnest([launch_ms, finish_ms]) FROM tasks)
    GROUP BY log_id
)
SELECT log_id, job_id, job_tags, clock - submitted_ms AS age_ms, count(*) FILTER (NOT ended) AS running_tasks,
       count(*) FILTER (ended) AS ended_tasks, min(launch_ms) FILTER (NOT ended) AS oldest_launch_ms
FROM job_starts ANTI JOIN job_ends USING (log_id, job_id) ANTI JOIN app_ends USING (log_id) JOIN clocks USING (log_id)
LEFT JOIN job_stages USING (log_id, job_id) LEFT JOIN tasks USING (log_id, stage_id)
GROUP BY ALL
