WITH RECURSIVE {{log_events}}, attempts AS (
    SELECT log_id, stage_id, stage_attempt, last(submitted_ms ORDER BY completed) AS submitted_ms
    FROM stage_events GROUP BY ALL
), indexed AS (SELECT *, try_cast(i ->> 'Index' AS INT) AS task_index FROM tasks)
SELECT log_id, task_id, stage_id, stage_attempt, i ->> 'Locality' AS locality, reason AS end_reason,
       class_name AS error_class,
       coalesce(ending ->> 'Description', ending ->> 'Message', ending ->> 'Kill Reason',
                ending ->> 'Loss Reason') AS error_text,
       try_cast(m ->> 'Memory Bytes Spilled' AS BIGINT) AS memory_spill_bytes, launch_ms - submitted_ms AS wait_ms,
       finish_ms - launch_ms - run_ms AS overhead_ms,
       CASE WHEN reason <> 'Success' THEN EXISTS (
           FROM indexed twin WHERE twin.reason = 'Success' AND twin.log_id = t.log_id AND twin.stage_id = t.stage_id
                               AND twin.stage_attempt = t.stage_attempt AND twin.task_index = t.task_index
       ) END AS recovered
FROM indexed t LEFT JOIN attempts USING (log_id, stage_id, stage_attempt)
