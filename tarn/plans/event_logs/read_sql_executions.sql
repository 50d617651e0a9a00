WITH RECURSIVE {{log_events}}
SELECT x.log_id, execution_id, first_event ->> 'description' AS description,
       CASE WHEN e.id IS NULL THEN 'running' WHEN (e.j ->> 'errorMessage') <> '' THEN 'failed'
            ELSE 'completed' END AS status,
       nullif(e.j ->> 'errorMessage', '') AS error_text, try_cast(first_event ->> 'time' AS BIGINT) AS start_ms,
       try_cast(e.j ->> 'time' AS BIGINT) - start_ms AS duration_ms,
       final_event ->> 'physicalPlanDescription' AS plan_text,
       plan_text IS DISTINCT FROM (first_event ->> 'physicalPlanDescription') AS replanned,
       (SELECT coalesce(list(job_id ORDER BY job_id), []) FROM job_starts s
        WHERE s.log_id = x.log_id AND execution_text = x.execution_id::TEXT) AS job_ids
FROM executions x
LEFT JOIN last_events e ON e.type = 'SQLExecutionEnd' AND e.log_id = x.log_id AND e.id = x.execution_id::TEXT
