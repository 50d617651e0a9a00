WITH runs AS (FROM transform_runs), {{run_edges}}, produced AS (
    SELECT table_name, version_text, first(run_id ORDER BY submitted_at, run_id) AS producer_run_id,
           first(transform_name ORDER BY submitted_at, run_id) AS producer_transform, count(*) AS producers
    FROM versions WHERE relationship = 'producedVersion' GROUP BY ALL
)
SELECT table_name, version_text, run_id AS consumer_run_id, transform_name AS consumer_transform,
       producer_run_id, producer_transform, coalesce(producers, 0) AS producers
FROM (FROM versions WHERE relationship = 'consumedVersion') FULL JOIN produced USING (table_name, version_text)
