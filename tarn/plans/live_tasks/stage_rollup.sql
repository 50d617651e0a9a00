WITH {{polled_tasks}}
SELECT app_id, stage_id, stage_attempt, count(*) AS tasks,
       count(*) FILTER (status = 'RUNNING') AS running, count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'KILLED') AS killed,
       count(DISTINCT task_index) FILTER (status = 'SUCCESS') AS done_indexes, count(DISTINCT executor_id) AS executors,
       min(launch_time) AS first_launch, coalesce(sum(COLUMNS('^(run_ms|gc_ms|.*_bytes)$')), 0)::BIGINT AS "\1"
FROM tasks GROUP BY app_id, stage_id, stage_attempt
