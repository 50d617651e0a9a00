WITH marked AS (
    SELECT *, ([kind, body, output_table] IS DISTINCT FROM lag([kind, body, output_table]) OVER ordered)::INT
    AS is_start
    FROM (SELECT DISTINCT * FROM transform_runs) WHERE rerun_of IS NULL
    WINDOW ordered AS (PARTITION BY transform_name ORDER BY submitted_at, run_id)
), numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY transform_name ORDER BY submitted_at, run_id)::INT AS revision
    FROM marked
)
SELECT transform_name, revision, any_value(kind) AS kind, first(run_id ORDER BY submitted_at, run_id) AS first_run_id,
       min(submitted_at) AS valid_from,
       lead(min(submitted_at)) OVER (PARTITION BY transform_name ORDER BY revision) AS valid_to,
       count(*) AS runs, count(*) FILTER (status = 'failed') AS failures
FROM numbered GROUP BY transform_name, revision
