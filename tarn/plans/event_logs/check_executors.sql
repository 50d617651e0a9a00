WITH RECURSIVE {{log_events}}, managers AS (
    SELECT log_id, id AS executor_id, j ->> '/Block Manager ID/Host' AS host,
           try_cast(j ->> 'Maximum Memory' AS BIGINT) AS max_memory
    FROM last_events WHERE type = 'BlockManagerAdded'
), excluded AS (SELECT log_id, id AS executor_id FROM last_events WHERE type = 'ExecutorExcluded')
SELECT log_id, executor_id, coalesce(a.host, managers.host) AS host, total_cores, max_memory,
       r.log_id IS NULL AS is_active, remove_reason, excluded.log_id IS NOT NULL AS is_excluded,
       count(task_id) AS tasks, count(*) FILTER (status = 'FAILED') AS failed_tasks,
       coalesce(sum(run_ms), 0)::BIGINT AS run_ms, coalesce(sum(gc_ms), 0)::BIGINT AS gc_ms,
       coalesce(sum(input_bytes), 0)::BIGINT AS input_bytes,
       sum(coalesce(remote_bytes, 0) + coalesce(local_bytes, 0))::BIGINT AS shuffle_read_bytes,
       coalesce(sum(shuffle_write_bytes), 0)::BIGINT AS shuffle_write_bytes
FROM executors_added a FULL JOIN managers USING (log_id, executor_id)
LEFT JOIN executors_removed r USING (log_id, executor_id) LEFT JOIN excluded USING (log_id, executor_id)
LEFT JOIN (FROM tasks WHERE ended) USING (log_id, executor_id)
GROUP BY ALL
