WITH reads AS (
    SELECT DISTINCT run_id, table_name, transform_name, submitted_at
    FROM (SELECT *, unnest(inputs, recursive := true) FROM transform_runs)
    WHERE table_name <> '' AND coalesce(as_of_version, '') = ''
)
SELECT r.run_id, table_name, transform_name,
       last(snapshot_id ORDER BY committed_at, snapshot_id) FILTER (committed_at <= submitted_at) AS snapshot_id,
       count(*) FILTER (committed_at > submitted_at) AS commits_since
FROM reads r LEFT JOIN table_snapshots USING (table_name) GROUP BY r.run_id, table_name, transform_name
