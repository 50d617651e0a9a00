-- The rows of both sensor tables at the reporting cutoff (old) and now (new).
live(era, snapshot_id) AS (
    SELECT era, arg_max(snapshot_id, (committed_at, snapshot_id))
    FROM table_snapshots, (VALUES ('old'), ('new')) eras(era)
    WHERE table_name IN ('lake.core.sensor_readings', 'lake.core.sensor_registry')
      AND (era = 'new' OR committed_at < TIMESTAMP '2025-04-10')
    GROUP BY era, table_name
    UNION ALL
    SELECT era, parent.snapshot_id
    FROM live JOIN table_snapshots child USING (snapshot_id)
    JOIN table_snapshots parent ON parent.snapshot_id = child.parent_id
    WHERE child.operation NOT IN ('create', 'overwrite')
), readings AS (
    SELECT * FROM sensor_readings JOIN live USING (snapshot_id)
), registry AS (
    SELECT * FROM sensor_registry JOIN live USING (snapshot_id)
)
