-- The metrics of the logged tasks.
task_metrics AS (
    SELECT log_id, stage_id, stage_attempt, executor_id, status,
           CASE WHEN ended THEN finish_ms - launch_ms END AS duration_ms,
           run_ms, cpu_ns, gc_ms, input_bytes, output_bytes, remote_bytes + local_bytes AS shuffle_read_bytes,
           shuffle_write_bytes, spill_bytes
    FROM tasks
)
