-- Every metric of every plan node, with its last reported value.
metric_entries AS (
    SELECT log_id, execution_id, node_path, node ->> 'nodeName' AS node_name,
           unnest(if(json_array_length(node, '$.metrics') > 0, json_extract(node, '$.metrics[*]'), [NULL])) AS metric
    FROM plan_tree
), reports AS (
    SELECT log_id, line_no, a ->> 'ID' AS id, a ->> 'Value' AS text, true AS by_tasks
    FROM (SELECT *, unnest(json_extract(info, '$.Accumulables[*]')) AS a FROM stage_events WHERE completed)
    UNION ALL
    SELECT log_id, line_no, a ->> 0, a ->> 1, false
    FROM (SELECT *, unnest(json_extract(j, '$.accumUpdates[*]')) AS a FROM lines WHERE type = 'DriverAccumUpdates')
), reported AS (
    SELECT log_id, id, last(number ORDER BY line_no) AS value,
           last(number ORDER BY line_no) FILTER (by_tasks) AS of_tasks
    FROM (SELECT *, try_cast(regexp_extract(text, '^[+-]?\d+$') AS BIGINT) AS number FROM reports) GROUP BY ALL
), node_metrics AS (
    SELECT e.log_id, execution_id, node_path, node_name, metric ->> 'name' AS metric_name, value, of_tasks, r.id
    FROM metric_entries e LEFT JOIN reported r ON r.log_id = e.log_id AND r.id = (metric ->> 'accumulatorId')
)
