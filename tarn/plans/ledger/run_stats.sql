SELECT transform_name, count(*) AS runs, count(*) FILTER (status = 'failed') AS failures, count(rerun_of) AS reruns,
       failures / runs AS failure_rate,
       coalesce(sum(row_count) FILTER (status = 'succeeded'), 0)::BIGINT AS rows_written,
       avg(epoch_us(completed_at) - epoch_us(submitted_at)) FILTER (status = 'succeeded') / 1e6 AS mean_seconds,
       max(completed_at) FILTER (status = 'succeeded') AS last_success,
       last(status ORDER BY submitted_at, run_id) AS last_status
FROM (SELECT DISTINCT * FROM transform_runs) GROUP BY transform_name
