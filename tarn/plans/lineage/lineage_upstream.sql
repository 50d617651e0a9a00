WITH RECURSIVE {{version_paths}}
SELECT child.t AS table_name, child.v AS version_text, parent.t AS upstream_table, parent.v AS upstream_version, hops
FROM paths WHERE child <> parent
