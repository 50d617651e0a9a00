WITH runs AS (FROM transform_runs), {{run_edges}}, nodes AS (
    SELECT submitted_at, run_id, 'SparkApplication' AS node_type, endpoint AS key, remote_url AS node_name FROM chains
    UNION ALL BY NAME
    SELECT submitted_at, run_id, 'SparkJob' AS node_type, run_id AS key, 'job for run ' || run_id AS node_name, kind
    FROM runs
    UNION ALL BY NAME
    SELECT submitted_at, run_id, 'Transform' AS node_type, transform_name AS key, transform_name AS node_name, kind
    FROM runs
    UNION ALL BY NAME
    SELECT submitted_at, run_id, 'TransformRun' AS node_type, run_id AS key, 'run ' || run_id AS node_name,
           status, row_count
    FROM runs
    UNION ALL BY NAME
    SELECT submitted_at, run_id, 'DatasetVersion' AS node_type, table_name || '.' || version_text AS key,
           table_name || '@' || version_text AS node_name
    FROM versions
)
SELECT 'spark:' || node_type || ':' || key AS node_id, node_type, node_name,
       if(node_type = 'SparkApplication', node_name, key) AS external_id, kind, status, row_count
FROM nodes QUALIFY row_number() OVER (PARTITION BY node_type, key ORDER BY submitted_at DESC, run_id DESC) = 1
