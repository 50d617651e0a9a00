WITH RECURSIVE {{log_events}}
SELECT log_id, execution_id, node_path, node_depth, node ->> 'nodeName' AS node_name,
       node ->> 'simpleString' AS node_text,
       coalesce(json_array_length(node, '$.children'), 0)::INT AS child_count
FROM plan_tree
