WITH RECURSIVE {{log_events}}, never_ran AS (
    SELECT log_id, stage_id, bool_or(job_ends.job_id IS NULL) AS is_awaited,
           last(list_filter(infos, lambda i: (i ->> 'Stage ID') = stage_id::TEXT)[1] ORDER BY line_no) AS info
    FROM job_stages JOIN job_starts USING (log_id, job_id) LEFT JOIN job_ends USING (log_id, job_id)
    ANTI JOIN stage_events USING (log_id, stage_id)
    GROUP BY log_id, stage_id
)
SELECT log_id, stage_id, stage_attempt,
       CASE WHEN NOT completed THEN 'active' WHEN failure_reason IS NULL THEN 'complete' ELSE 'failed' END AS status,
       stage_name, num_tasks, submitted_ms, completed_ms, failure_reason
FROM stage_events QUALIFY row_number() OVER (PARTITION BY log_id, stage_id, stage_attempt ORDER BY completed DESC) = 1
UNION ALL
SELECT log_id, stage_id, 0, if(is_awaited, 'pending', 'skipped'), info ->> 'Stage Name',
       try_cast(info ->> 'Number of Tasks' AS INT), NULL, NULL, NULL
FROM never_ran
