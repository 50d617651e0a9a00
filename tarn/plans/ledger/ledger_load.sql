WITH {{valid_messages}}
SELECT run_id, if(message_id IS NULL, 'ledger', 'feed') AS origin, transform_name, kind, status, error_text,
       output_table,
       output_snapshot_id, row_count, submitted_at, completed_at, rerun_of, coalesce(len(inputs), 0)::INT AS input_count
FROM (FROM messages UNION ALL BY NAME FROM transform_runs)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY message_id DESC NULLS LAST) = 1
