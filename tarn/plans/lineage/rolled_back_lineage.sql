WITH RECURSIVE {{version_paths}}, origins AS (
    SELECT {t: table_name, v: snapshot_id::TEXT} AS origin, snapshot_id FROM table_snapshots s
    WHERE EXISTS (FROM table_snapshots later JOIN table_snapshots base ON base.snapshot_id = later.parent_id
                  WHERE later.table_name = s.table_name AND later.committed_at > s.committed_at
                    AND base.committed_at < s.committed_at)
)
SELECT version.t AS table_name, version.v AS version_text, min(hops) AS hops,
       first(snapshot_id ORDER BY hops, snapshot_id) AS rolled_back_id
FROM (SELECT origin AS version, 0 AS hops, snapshot_id FROM origins
      UNION ALL SELECT child, hops, snapshot_id FROM paths JOIN origins ON parent = origin)
GROUP BY ALL
