WITH judged AS (
    SELECT *, list_transform(coalesce(inputs, []), lambda i: string_split(i.table_name, '.')[-1]) AS aliases,
           CASE WHEN transform_name IS NULL OR kind IS NULL OR body IS NULL OR output_table IS NULL THEN 'missing_field'
                WHEN kind NOT IN ('sql', 'pyspark') THEN 'bad_kind'
                WHEN output_mode NOT IN ('append', 'overwrite', 'create') THEN 'bad_mode'
                WHEN list_count(aliases) < len(aliases) THEN 'bad_input'
                WHEN list_unique(aliases) < len(aliases) THEN 'alias_clash' END AS problem
    FROM transform_manifests
)
SELECT manifest_id, problem IS NULL AS is_valid, problem,
       CASE WHEN is_valid THEN coalesce(output_mode, 'append') END AS write_mode,
       CASE WHEN is_valid THEN len(aliases)::INT END AS input_count
FROM judged
