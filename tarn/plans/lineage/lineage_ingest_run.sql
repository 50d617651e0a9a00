WITH runs AS (FROM transform_runs WHERE status = 'succeeded' ORDER BY submitted_at DESC, run_id DESC LIMIT 1),
{{run_edges}}
SELECT *, split_part(source_id, ':', 2) AS source_type, split_part(target_id, ':', 2) AS target_type FROM edges
