WITH readable AS (
    SELECT * FROM (SELECT *, CASE WHEN json_valid(schema_json) THEN schema_json END::JSON AS j FROM table_snapshots)
    WHERE json_type(j) = 'ARRAY'
), declared AS (
    SELECT snapshot_id, e ->> 'name' AS column_name, e ->> 'type' AS type, e ->> 'nullable' AS nullable
    FROM (SELECT snapshot_id, unnest(json_extract(j, '$[*]')) AS e,
                 generate_subscripts(json_extract(j, '$[*]'), 1) AS place FROM readable)
    WHERE column_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, column_name ORDER BY place) = 1
), compared AS (
    SELECT DISTINCT c.snapshot_id, c.parent_id, c.table_name, d.column_name
    FROM (SELECT *, unnest([snapshot_id, parent_id]) AS side FROM readable) c JOIN declared d ON d.snapshot_id = c.side
    WHERE c.parent_id IN (SELECT snapshot_id FROM readable)
)
SELECT c.snapshot_id, c.column_name, c.table_name,
       CASE WHEN o.column_name IS NULL THEN 'added' WHEN n.column_name IS NULL THEN 'dropped'
            WHEN o.type IS DISTINCT FROM n.type THEN 'retyped'
            WHEN o.nullable IS DISTINCT FROM n.nullable THEN 'nullability' END AS change_kind,
       o.type AS old_type, n.type AS new_type
FROM compared c
LEFT JOIN declared o ON o.snapshot_id = c.parent_id AND o.column_name = c.column_name
LEFT JOIN declared n ON n.snapshot_id = c.snapshot_id AND n.column_name = c.column_name
WHERE change_kind IS NOT NULL
