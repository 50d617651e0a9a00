WITH {{polled_tasks}}
SELECT app_id, stage_id, stage_attempt,
       row_number() OVER (PARTITION BY app_id, stage_id, stage_attempt
                          ORDER BY run_ms DESC NULLS LAST, task_id)::INT AS place,
       task_id, status, executor_id, run_ms, duration_ms
FROM tasks QUALIFY place BETWEEN 6 AND 10
