WITH {{current_snapshots}}, named AS (
    SELECT table_name, table_type,
           unnest(regexp_extract(table_name, '(?s)^([^.]*)\.([^.]*)\.(.*)$',
                                 ['catalog_name', 'namespace_name', 'short_name']))
    FROM catalog_tables
)
SELECT table_name, catalog_name, namespace_name, short_name, table_type, snapshot_id, committed_at
FROM named LEFT JOIN heads USING (table_name)
WHERE regexp_full_match(short_name, '(?is).*daily.*|raw_.*|sensor_.*')
