SELECT row_number() OVER (ORDER BY completed_at DESC NULLS LAST, run_id)::INT AS place, run_id, transform_name, kind,
       status, output_table, output_snapshot_id, row_count, completed_at, rerun_of, count(*) OVER () AS total
FROM (SELECT DISTINCT * FROM transform_runs) QUALIFY place <= 100
