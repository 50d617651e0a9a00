SELECT row_number() OVER (ORDER BY event_time DESC, event_id DESC)::INT AS place,
       event_id, event_time, event_type, activity_id, job_name, run_id,
       coalesce(len(input_tables), 0)::INT AS input_count, coalesce(len(output_tables), 0)::INT AS output_count,
       status AS run_status
FROM (SELECT DISTINCT * FROM lineage_events) LEFT JOIN (SELECT DISTINCT run_id, status FROM transform_runs)
USING (run_id)
QUALIFY place <= 20
