WITH accepted AS (
    SELECT * FROM graph_changesets
    WHERE len(entities) > 0
      AND len(list_filter(entities, lambda e: e.node_id <> '' AND e.node_type <> '')) = len(entities)
      AND len(list_filter(links, lambda l: l.source_id <> '' AND l.target_id <> '' AND l.relationship <> ''))
          IS NOT DISTINCT FROM len(links)
), entries AS (
    SELECT changeset_id, generate_subscripts(entities, 1) AS place, unnest(entities, recursive := true) FROM accepted
), edges AS (SELECT DISTINCT * FROM (SELECT unnest(links, recursive := true) FROM accepted))
SELECT node_id, node_type, props, changeset_id, count(DISTINCT changeset_id) OVER (PARTITION BY node_id) AS writes,
       (SELECT count(*) FROM edges WHERE source_id = node_id) AS out_links,
       (SELECT count(*) FROM edges WHERE target_id = node_id) AS in_links
FROM entries QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY changeset_id DESC, place DESC) = 1
