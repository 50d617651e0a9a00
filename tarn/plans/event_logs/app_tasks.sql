WITH RECURSIVE {{log_events}}
SELECT log_id, task_id, stage_id, stage_attempt, try_cast(i ->> 'Index' AS INT) AS task_index,
       try_cast(i ->> 'Attempt' AS INT) AS task_attempt, executor_id, host,
       try_cast(i ->> 'Speculative' AS BOOLEAN) AS speculative, status, launch_ms,
       CASE WHEN ended THEN finish_ms - launch_ms END AS duration_ms, run_ms, gc_ms, input_bytes, output_bytes,
       remote_bytes + local_bytes AS shuffle_read_bytes, shuffle_write_bytes, spill_bytes
FROM tasks
