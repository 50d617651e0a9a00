WITH RECURSIVE runs AS (SELECT DISTINCT run_id, rerun_of, status FROM transform_runs), family AS (
    SELECT run_id, status, run_id AS root_run_id, 0 AS hops, rerun_of IS NOT NULL AS root_lost
    FROM runs WHERE rerun_of IS NULL OR rerun_of NOT IN (SELECT run_id FROM runs)
    UNION ALL
    SELECT runs.run_id, runs.status, root_run_id, hops + 1, root_lost
    FROM family JOIN runs ON runs.rerun_of = family.run_id
)
SELECT run_id, root_run_id, hops, root_lost, count(*) OVER whole AS family_runs,
       bool_or(status = 'succeeded') OVER whole AS family_succeeded
FROM family WINDOW whole AS (PARTITION BY root_run_id)
UNION ALL BY NAME
SELECT run_id FROM runs ANTI JOIN family USING (run_id)
