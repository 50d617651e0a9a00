SELECT r.run_id, output_table, output_snapshot_id,
       CASE WHEN coalesce(output_snapshot_id, '') = '' THEN 'not_recorded'
            WHEN s.snapshot_id IS NULL THEN 'unknown_snapshot' ELSE 'written_by_another' END AS problem,
       s.run_id AS written_by,
       (SELECT last(snapshot_id ORDER BY committed_at, snapshot_id) FROM table_snapshots own
        WHERE own.run_id = r.run_id AND own.table_name = output_table) AS own_snapshot_id
FROM (SELECT DISTINCT * FROM transform_runs) r
LEFT JOIN table_snapshots s ON s.table_name = output_table AND s.snapshot_id::TEXT = output_snapshot_id
WHERE status = 'succeeded' AND s.run_id IS DISTINCT FROM r.run_id
