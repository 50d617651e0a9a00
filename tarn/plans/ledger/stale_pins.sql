WITH pins AS (
    SELECT DISTINCT *
    FROM (SELECT run_id, submitted_at, rerun_of, unnest(inputs, recursive := true) FROM transform_runs)
)
SELECT p.run_id, s.snapshot_id, s.table_name, count(*) AS commits_behind, min(newer.committed_at) AS outdated_since,
       p.rerun_of IS NOT NULL AS is_rerun
FROM pins p JOIN table_snapshots s ON s.table_name = p.table_name AND s.snapshot_id::TEXT = p.as_of_version
JOIN table_snapshots newer ON newer.table_name = s.table_name
WHERE newer.committed_at > s.committed_at AND newer.committed_at <= p.submitted_at
GROUP BY ALL
