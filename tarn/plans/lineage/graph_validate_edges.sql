WITH nodes AS (
    SELECT node_id, last(node_type ORDER BY changeset_id, place) AS node_type
    FROM (SELECT changeset_id, generate_subscripts(entities, 1) AS place, unnest(entities, recursive := true)
          FROM graph_changesets)
    WHERE node_id <> '' AND node_type <> '' GROUP BY node_id
), rules(relationship, from_type, to_type) AS (
    VALUES ('hasJob', 'SparkApplication', 'SparkJob'), ('runs', 'SparkJob', 'TransformRun'),
           ('executesTransform', 'TransformRun', 'Transform'), ('producedVersion', 'TransformRun', 'DatasetVersion'),
           ('consumedVersion', 'TransformRun', 'DatasetVersion')
)
SELECT source_id, target_id, relationship,
       CASE WHEN from_type IS NULL THEN 'unknown_relationship' WHEN s.node_id IS NULL THEN 'missing_source'
            WHEN t.node_id IS NULL THEN 'missing_target' WHEN s.node_type <> from_type THEN 'wrong_source_type'
            WHEN t.node_type <> to_type THEN 'wrong_target_type' END AS problem,
       s.node_type AS source_type, t.node_type AS target_type
FROM (SELECT DISTINCT * FROM (SELECT unnest(links, recursive := true) FROM graph_changesets))
LEFT JOIN rules USING (relationship)
LEFT JOIN nodes s ON s.node_id = source_id LEFT JOIN nodes t ON t.node_id = target_id
WHERE source_id <> '' AND target_id <> '' AND relationship <> '' AND problem IS NOT NULL
