WITH RECURSIVE {{log_events}}, attempts AS (
    SELECT log_id, stage_id, stage_attempt,
           coalesce(max(if(failure_reason IS NULL, 'complete', 'failed')) FILTER (completed), 'active') AS status
    FROM stage_events GROUP BY ALL
), measured AS (
    SELECT log_id, stage_id, stage_attempt, run_ms AS task_run_ms, gc_ms AS task_gc_ms,
           try_cast(m ->> 'Memory Bytes Spilled' AS BIGINT) AS task_memory_spill_bytes
    FROM tasks WHERE status = 'SUCCESS'
    UNION ALL BY NAME
    SELECT log_id, stage_id, stage_attempt, count(*) AS executor_tasks,
           sum(coalesce(run_ms, 0))::BIGINT AS executor_run_ms,
           sum(coalesce(input_bytes, 0))::BIGINT AS executor_input_bytes,
           sum(coalesce(remote_bytes, 0) + coalesce(local_bytes, 0))::BIGINT AS executor_shuffle_read_bytes
    FROM tasks WHERE ended AND executor_id IS NOT NULL GROUP BY log_id, stage_id, stage_attempt, executor_id
), listed AS (
    SELECT log_id, stage_id, stage_attempt, status,
           list_filter(list_sort(list(COLUMNS('^((task|executor)_.*)$'))), lambda v: v IS NOT NULL) AS "\1"
    FROM attempts LEFT JOIN measured USING (log_id, stage_id, stage_attempt) GROUP BY 1, 2, 3, 4
), picked AS (
    SELECT * EXCLUDE (vs), if(len(vs) > 0, [vs[least(q * len(vs) // 4 + 1, len(vs))] FOR q IN range(5)], NULL) AS five
    FROM listed UNPIVOT (vs FOR metric IN (COLUMNS('^(task|executor)_')))
)
FROM picked PIVOT (first(five) FOR metric IN (
    'task_run_ms', 'task_gc_ms', 'task_memory_spill_bytes', 'executor_tasks', 'executor_run_ms', 'executor_input_bytes',
    'executor_shuffle_read_bytes'))
