WITH RECURSIVE {{log_events}}, attempts AS (
    SELECT log_id, stage_id, stage_attempt,
           coalesce(max(if(failure_reason IS NULL, 'complete', 'failed')) FILTER (completed), 'active') AS status
    FROM stage_events GROUP BY ALL
    UNION ALL
    SELECT log_id, stage_id, 0, if(bool_or(job_ends.job_id IS NULL), 'pending', 'skipped')
    FROM job_stages LEFT JOIN job_ends USING (log_id, job_id) ANTI JOIN stage_events USING (log_id, stage_id)
    GROUP BY log_id, stage_id
), {{task_metrics}}
SELECT log_id, stage_id, stage_attempt, a.status,
       count(*) FILTER (t.status = 'RUNNING') AS running, count(*) FILTER (t.status = 'SUCCESS') AS succeeded,
       count(*) FILTER (t.status = 'FAILED') AS failed, count(*) FILTER (t.status = 'KILLED') AS killed,
       coalesce(sum(COLUMNS('^(.*_(ms|ns|bytes))$')), 0)::BIGINT AS "\1"
FROM attempts a LEFT JOIN task_metrics t USING (log_id, stage_id, stage_attempt)
GROUP BY log_id, stage_id, stage_attempt, a.status
