WITH nodes AS (
    SELECT node_id, last(node_type ORDER BY changeset_id, place) AS node_type
    FROM (SELECT changeset_id, generate_subscripts(entities, 1) AS place, unnest(entities, recursive := true)
          FROM graph_changesets)
    WHERE node_id <> '' AND node_type <> '' GROUP BY node_id
), edges AS (
    SELECT source_id, target_id, relationship, s.node_type AS source_type, t.node_type AS target_type
    FROM (SELECT DISTINCT * FROM (SELECT unnest(links, recursive := true) FROM graph_changesets))
    LEFT JOIN nodes s ON s.node_id = source_id LEFT JOIN nodes t ON t.node_id = target_id
    WHERE source_id <> '' AND target_id <> ''
), chains AS (
    SELECT node_id,
           min(target_id) FILTER (relationship = 'executesTransform' AND target_type = 'Transform') AS transform_id,
           (SELECT min(a.source_id) FROM edges j JOIN edges a ON a.target_id = j.source_id
            WHERE j.target_id = node_id AND j.relationship = 'runs' AND j.source_type = 'SparkJob'
              AND a.relationship = 'hasJob' AND a.source_type = 'SparkApplication') AS application_id,
           count(*) FILTER (relationship = 'producedVersion' AND target_type = 'DatasetVersion') AS produced,
           count(*) FILTER (relationship = 'consumedVersion' AND target_type = 'DatasetVersion') AS consumed,
           count(*) FILTER (relationship IN ('producedVersion', 'consumedVersion')
                            AND target_type IS DISTINCT FROM 'DatasetVersion') AS broken_links
    FROM nodes LEFT JOIN edges ON source_id = node_id WHERE node_type = 'TransformRun' GROUP BY node_id
)
SELECT *, transform_id IS NOT NULL AND application_id IS NOT NULL AND broken_links = 0 AS is_complete FROM chains
