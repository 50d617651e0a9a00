WITH {{valid_messages}}, commits AS (
    SELECT run_id, table_name, snapshot_id FROM table_snapshots
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY committed_at DESC, snapshot_id DESC) = 1
), sightings AS (
    SELECT run_id, min(job_name) AS transform_name, min(event_time) AS started_at,
           list_sort(list_distinct(flatten(list(input_tables)))) AS tables_read,
           bool_or(event_type IN ('FAIL', 'ABORT')) AS has_failed
    FROM lineage_events GROUP BY run_id
), nodes AS (
    SELECT node_id[20:] AS run_id,
           last(CASE WHEN json_valid(props) THEN props END ORDER BY changeset_id, place) AS props
    FROM (SELECT changeset_id, generate_subscripts(entities, 1) AS place, unnest(entities, recursive := true)
          FROM graph_changesets)
    WHERE starts_with(node_id, 'spark:TransformRun:') GROUP BY node_id
)
SELECT run_id, commits.run_id IS NOT NULL AS in_snapshots, sightings.run_id IS NOT NULL AS in_events,
       nodes.run_id IS NOT NULL AS in_graph, table_name AS output_table, snapshot_id::TEXT AS output_snapshot_id,
       transform_name, started_at, coalesce(tables_read, []) AS tables_read,
       CASE WHEN json_type(props, '$.status') = 'VARCHAR' THEN props ->> 'status' WHEN in_snapshots THEN 'succeeded'
            WHEN has_failed THEN 'failed' ELSE 'unknown' END AS status
FROM commits FULL JOIN sightings USING (run_id) FULL JOIN nodes USING (run_id)
WHERE run_id <> '' AND run_id NOT IN (SELECT run_id FROM transform_runs UNION SELECT run_id FROM messages)
