WITH {{current_snapshots}}, last_successes AS (
    SELECT * FROM transform_runs WHERE status = 'succeeded'
    QUALIFY row_number() OVER (PARTITION BY output_table ORDER BY submitted_at DESC, run_id DESC) = 1
), reads AS (
    SELECT output_table, transform_name, run_id, submitted_at, unnest(inputs, recursive := true) FROM last_successes
)
SELECT DISTINCT output_table, transform_name, reads.run_id, submitted_at, table_name AS input_table,
       nullif(as_of_version, '') AS read_version, snapshot_id AS current_snapshot_id, committed_at AS current_since
FROM reads JOIN heads USING (table_name)
WHERE table_name <> output_table
  AND CASE WHEN as_of_version <> '' THEN as_of_version <> snapshot_id::TEXT ELSE committed_at > submitted_at END
