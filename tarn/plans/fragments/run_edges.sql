-- The dataset versions and the edges of a preceding "runs".
chains AS (
    SELECT *, CASE WHEN starts_with(remote_url, 'sc://') THEN regexp_extract(remote_url, '^sc://([^/]*)', 1)
                   ELSE remote_url END AS endpoint
    FROM runs
), versions AS (
    SELECT * FROM (
        SELECT run_id, transform_name, submitted_at, 'producedVersion' AS relationship,
               output_table AS table_name, output_snapshot_id AS version_text
        FROM runs
        UNION
        SELECT run_id, transform_name, submitted_at, 'consumedVersion', unnest(inputs, recursive := true) FROM runs)
    WHERE table_name <> '' AND version_text <> ''
), edges(source_id, target_id, relationship) AS (
    SELECT * FROM (
        SELECT 'spark:SparkApplication:' || endpoint, 'spark:SparkJob:' || run_id, 'hasJob' FROM chains
        UNION SELECT 'spark:SparkJob:' || run_id, 'spark:TransformRun:' || run_id, 'runs' FROM runs
        UNION SELECT 'spark:TransformRun:' || run_id, 'spark:Transform:' || transform_name, 'executesTransform'
              FROM runs
        UNION SELECT 'spark:TransformRun:' || run_id, 'spark:DatasetVersion:' || table_name || '.' || version_text,
                     relationship
              FROM versions)
)
