WITH {{current_snapshots}}, lists AS (
    SELECT table_name, partition_columns,
           json_extract(CASE WHEN json_valid(schema_json) THEN schema_json END, '$[*]') AS elements
    FROM catalog_tables JOIN heads USING (table_name)
)
SELECT table_name, ordinal::INT AS ordinal, e ->> 'name' AS column_name, e ->> 'type' AS data_type,
       try_cast(e ->> 'nullable' AS BOOLEAN) AS is_nullable,
       coalesce(list_contains(partition_columns, e ->> 'name'), false) AS is_partition
FROM (SELECT *, generate_subscripts(elements, 1) AS ordinal, unnest(elements) AS e FROM lists)
