SELECT run_id, table_name, transform_name, count(DISTINCT activity_id) AS activities, min(event_time) AS first_seen
FROM (SELECT *, unnest(input_tables) AS table_name FROM lineage_events) JOIN transform_runs USING (run_id)
ANTI JOIN (SELECT run_id, unnest(inputs, recursive := true) FROM transform_runs) USING (run_id, table_name)
WHERE table_name IS NOT NULL GROUP BY ALL
