SELECT DISTINCT a.run_id AS first_run_id, b.run_id AS second_run_id, a.output_table, b.submitted_at AS overlap_from,
       least(a.completed_at, b.completed_at) AS overlap_to,
       a.status = 'succeeded' AND b.status = 'succeeded' AS both_succeeded
FROM transform_runs a JOIN transform_runs b ON a.output_table = b.output_table
WHERE a.submitted_at < b.completed_at AND b.submitted_at < a.completed_at
  AND (a.submitted_at, a.run_id) < (b.submitted_at, b.run_id)
