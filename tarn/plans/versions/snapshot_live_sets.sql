WITH RECURSIVE stored AS (
    SELECT snapshot_id AS member, count(*) AS n
    FROM (SELECT snapshot_id FROM output_rows UNION ALL SELECT snapshot_id FROM sensor_readings
          UNION ALL SELECT snapshot_id FROM sensor_registry)
    GROUP BY ALL
), live AS (
    SELECT snapshot_id, table_name, snapshot_id AS member, parent_id, operation IN ('create', 'overwrite') AS is_base
    FROM table_snapshots
    UNION ALL
    SELECT live.snapshot_id, live.table_name, p.snapshot_id, p.parent_id, p.operation IN ('create', 'overwrite')
    FROM live JOIN table_snapshots p ON p.snapshot_id = live.parent_id WHERE NOT live.is_base
)
SELECT snapshot_id, table_name, max(member) FILTER (is_base) AS base_id, count(*) AS live_snapshots,
       coalesce(max(n) FILTER (member = snapshot_id), 0) AS added_rows, coalesce(sum(n), 0)::BIGINT AS live_rows
FROM live LEFT JOIN stored USING (member) GROUP BY snapshot_id, table_name
