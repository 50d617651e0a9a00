WITH RECURSIVE {{log_events}}, {{node_metrics}}
SELECT regexp_extract(node_name, '^[^ ]*') AS operator_name, metric_name, count(*) AS entries,
       count(DISTINCT (log_id, execution_id)) AS executions, count(of_tasks) AS measured,
       sum(of_tasks)::BIGINT AS total, max(of_tasks) AS largest
FROM node_metrics GROUP BY ALL
