WITH RECURSIVE {{log_events}}, successions AS (
    SELECT log_id, app_name, lag(log_id) OVER (PARTITION BY app_name ORDER BY start_ms, log_id) AS previous_log_id
    FROM app_starts SEMI JOIN (FROM last_events WHERE type = 'EnvironmentUpdate') USING (log_id)
    WHERE app_name IS NOT NULL AND start_ms IS NOT NULL
    QUALIFY previous_log_id IS NOT NULL
)
SELECT r.log_id, setting, app_name, previous_log_id,
       max(setting_value) FILTER (side = previous_log_id) AS old_value,
       max(setting_value) FILTER (side = r.log_id) AS new_value
FROM (SELECT *, unnest([log_id, previous_log_id]) AS side FROM successions) r JOIN settings s ON s.log_id = side
WHERE section_name = 'Spark Properties' AND NOT starts_with(setting, 'spark.app.') AND setting <> 'spark.driver.host'
GROUP BY r.log_id, setting, app_name, previous_log_id HAVING old_value IS DISTINCT FROM new_value
