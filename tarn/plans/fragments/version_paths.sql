-- The least number of links from each output version to each version upstream of it.
links AS (
    SELECT DISTINCT {t: output_table, v: output_snapshot_id} AS child, {t: table_name, v: as_of_version} AS parent
    FROM (SELECT output_table, output_snapshot_id, unnest(inputs, recursive := true) FROM transform_runs)
    WHERE output_table <> '' AND output_snapshot_id <> '' AND table_name <> '' AND as_of_version <> ''
), paths(child, parent, hops) USING KEY (child, parent) AS (
    SELECT child, parent, 1 FROM links
    UNION ALL
    SELECT DISTINCT p.child, l.parent, p.hops + 1 FROM paths p JOIN links l ON l.child = p.parent
    WHERE NOT EXISTS (FROM recurring.paths known WHERE known.child = p.child AND known.parent = l.parent)
)
