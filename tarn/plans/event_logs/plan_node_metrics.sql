WITH RECURSIVE {{log_events}}, {{node_metrics}}
SELECT * EXCLUDE (of_tasks, id) FROM node_metrics
