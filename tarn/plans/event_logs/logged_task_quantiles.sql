WITH RECURSIVE {{log_events}}, {{task_metrics}}
SELECT log_id, stage_id, stage_attempt, pct / 100 AS quantile,
       list_sort(list(COLUMNS('^(.*_(ms|ns|bytes))$')))[pct * count(COLUMNS('^(.*_(ms|ns|bytes))$')) // 100 + 1] AS "\1"
FROM task_metrics, (VALUES (5), (25), (50), (75), (95)) wanted(pct)
WHERE status = 'SUCCESS' AND stage_id IS NOT NULL AND stage_attempt IS NOT NULL
GROUP BY log_id, stage_id, stage_attempt, pct
