WITH {{polled_tasks}}
SELECT app_id, stage_id, stage_attempt, pct,
       list_sort(list(COLUMNS('^(.*_(ms|ns|bytes))$')))[pct * count(COLUMNS('^(.*_(ms|ns|bytes))$')) // 100 + 1] AS "\1"
FROM tasks, (VALUES (5), (50), (95)) wanted(pct) WHERE status = 'SUCCESS'
GROUP BY app_id, stage_id, stage_attempt, pct
