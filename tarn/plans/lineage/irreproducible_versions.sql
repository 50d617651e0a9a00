WITH RECURSIVE {{version_paths}}, origins AS (
    SELECT {t: output_table, v: output_snapshot_id} AS origin, run_id FROM transform_runs
    WHERE output_table <> '' AND output_snapshot_id <> ''
      AND len(list_filter(inputs, lambda i: coalesce(i.as_of_version, '') = '')) > 0
)
SELECT version.t AS table_name, version.v AS version_text, min(hops) AS hops,
       first(run_id ORDER BY hops, run_id) AS origin_run_id
FROM (SELECT origin AS version, 0 AS hops, run_id FROM origins
      UNION ALL SELECT child, hops, run_id FROM paths JOIN origins ON parent = origin)
GROUP BY ALL
