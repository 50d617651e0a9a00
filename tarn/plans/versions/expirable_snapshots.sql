WITH RECURSIVE {{current_snapshots}}, pins AS (
    SELECT unnest(inputs, recursive := true) FROM transform_runs
    UNION SELECT unnest(inputs, recursive := true) FROM transform_manifests
), needed AS (
    SELECT snapshot_id FROM table_snapshots s
    WHERE committed_at >= TIMESTAMP '2025-04-10' OR snapshot_id IN (SELECT snapshot_id FROM heads)
       OR EXISTS (FROM pins WHERE pins.table_name = s.table_name AND as_of_version = s.snapshot_id::TEXT)
    UNION
    SELECT parent_id FROM needed JOIN table_snapshots USING (snapshot_id) WHERE operation NOT IN ('create', 'overwrite')
), stored AS (
    SELECT snapshot_id, count(*) AS stored_rows
    FROM (SELECT snapshot_id FROM output_rows UNION ALL SELECT snapshot_id FROM sensor_readings
          UNION ALL SELECT snapshot_id FROM sensor_registry)
    GROUP BY snapshot_id
)
SELECT snapshot_id, table_name, operation, committed_at, coalesce(stored_rows, 0) AS freed_rows
FROM table_snapshots ANTI JOIN needed USING (snapshot_id) LEFT JOIN stored USING (snapshot_id)
