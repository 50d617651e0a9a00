WITH RECURSIVE {{log_events}}, {{task_metrics}}
SELECT log_id, stage_id, stage_attempt, executor_id,
       count(*) FILTER (status = 'RUNNING') AS running, count(*) FILTER (status = 'SUCCESS') AS succeeded,
       count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'KILLED') AS killed,
       coalesce(sum(COLUMNS('^(.*_(ms|ns|bytes))$')), 0)::BIGINT AS "\1"
FROM task_metrics
GROUP BY log_id, stage_id, stage_attempt, executor_id
