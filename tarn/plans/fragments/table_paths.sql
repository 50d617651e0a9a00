-- The tables that successful runs touch, the links between them, and the shortest paths along those.
flows AS (
    SELECT DISTINCT unnest(inputs).table_name AS source, output_table AS target
    FROM transform_runs WHERE status = 'succeeded'
), names AS (
    SELECT * FROM (SELECT source AS table_name FROM flows
                   UNION SELECT output_table FROM transform_runs WHERE status = 'succeeded')
    WHERE table_name <> ''
), links AS (
    SELECT * FROM flows WHERE source <> '' AND target <> '' AND source <> target
), paths(source, target, hops) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.source, l.target, p.hops + 1 FROM paths p JOIN links l ON l.source = p.target
    WHERE NOT EXISTS (FROM recurring.paths known WHERE known.source = p.source AND known.target = l.target)
)
