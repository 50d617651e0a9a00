WITH {{current_snapshots}}
SELECT t.table_name, snapshot_id, parent_id, operation, committed_at,
       (SELECT count(*) FROM table_snapshots s WHERE s.table_name = t.table_name) AS snapshots,
       t.table_name IN (SELECT table_name FROM catalog_tables) AS in_catalog
FROM (SELECT table_name FROM catalog_tables UNION SELECT table_name FROM heads) t LEFT JOIN heads USING (table_name)
