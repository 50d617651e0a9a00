-- Every task as its latest poll shows it.
tasks AS (
    SELECT * EXCLUDE (task_metrics), unnest(task_metrics)
    FROM (SELECT * FROM task_polls QUALIFY row_number() OVER (PARTITION BY app_id, task_id ORDER BY polled_at DESC) = 1)
)
