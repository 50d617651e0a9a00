WITH {{current_snapshots}}, declared AS (
    SELECT manifest_id, generate_subscripts(inputs, 1)::INT AS input_no, unnest(inputs, recursive := true)
    FROM transform_manifests
)
SELECT manifest_id, input_no, d.table_name,
       CASE WHEN h.snapshot_id IS NULL THEN 'unknown_table' WHEN coalesce(as_of_version, '') = '' THEN 'latest'
            WHEN s.snapshot_id IS NOT NULL THEN 'pinned' ELSE 'unknown_version' END AS resolution,
       CASE resolution WHEN 'latest' THEN h.snapshot_id WHEN 'pinned' THEN s.snapshot_id END AS snapshot_id,
       d.table_name || if(as_of_version <> '', ' VERSION AS OF ' || as_of_version, '') AS select_text
FROM declared d LEFT JOIN heads h ON h.table_name = d.table_name
LEFT JOIN table_snapshots s ON s.table_name = d.table_name AND s.snapshot_id::TEXT = d.as_of_version
