WITH RECURSIVE {{log_events}}
SELECT log_id, app_id, attempt_id, app_name, user_name, spark_version, start_ms, end_ms,
       end_ms - start_ms AS duration_ms,
       app_ends.log_id IS NOT NULL AS completed, nullif(count(app_id) OVER (PARTITION BY app_id), 0) AS attempts
FROM (SELECT DISTINCT log_id FROM event_log) LEFT JOIN app_starts USING (log_id) LEFT JOIN app_ends USING (log_id)
LEFT JOIN (SELECT log_id, j ->> 'Spark Version' AS spark_version FROM last_events WHERE type = 'LogStart')
USING (log_id)
