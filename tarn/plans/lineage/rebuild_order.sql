WITH RECURSIVE {{table_paths}}, blocked AS (
    SELECT DISTINCT target FROM paths WHERE source IN (SELECT source FROM paths WHERE source = target)
), walks(table_name, steps) AS (
    SELECT table_name, 0 FROM names WHERE table_name NOT IN (FROM blocked)
    UNION
    SELECT target, steps + 1 FROM walks JOIN links ON source = table_name WHERE target NOT IN (FROM blocked)
), neighbours AS (
    SELECT unnest([source, target]) AS one, unnest([target, source]) AS other FROM links
), labels(table_name, group_name) USING KEY (table_name) AS (
    SELECT table_name, table_name FROM names
    UNION ALL
    SELECT n.other, min(l.group_name)
    FROM labels l JOIN neighbours n ON n.one = l.table_name JOIN recurring.labels known ON known.table_name = n.other
    WHERE l.group_name < known.group_name GROUP BY n.other
)
SELECT table_name, (SELECT max(steps) FROM walks WHERE walks.table_name = labels.table_name) AS wave,
       group_name, count(*) OVER (PARTITION BY group_name) AS group_size
FROM labels
