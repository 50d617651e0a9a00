-- The valid messages of the run feed, with the columns of the ledger.
records AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS j,
           list_transform([j ->> 'submitted_at', j ->> 'completed_at'], lambda t: CASE
               WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
               THEN make_timestamp(epoch_us(try_cast(t AS TIMESTAMPTZ))) END) AS times,
           list_transform(['run_id', 'transform', 'error', 'output_table', 'output_snapshot_id', 'rerun_of'],
                          lambda member: if(json_type(j, member) = 'VARCHAR', j ->> member, NULL)) AS texts
    FROM run_feed
), messages AS (
    SELECT * FROM (
        SELECT message_id, arrived_at, remote_url, texts[1] AS run_id, texts[2] AS transform_name,
               j ->> 'kind' AS kind, j ->> 'status' AS status, texts[3] AS error_text,
               texts[4] AS output_table, texts[5] AS output_snapshot_id,
               try_cast(j ->> 'row_count' AS BIGINT) AS row_count, times[1] AS submitted_at, times[2] AS completed_at,
               texts[6] AS rerun_of,
               list_transform(json_extract(j, '$.inputs[*]'), lambda i: {
                   table_name: if(json_type(i, 'table') = 'VARCHAR', i ->> 'table', NULL),
                   as_of_version: if(json_type(i, 'as_of_version') = 'VARCHAR', i ->> 'as_of_version', NULL)}) AS inputs
        FROM records)
    WHERE run_id <> '' AND transform_name <> '' AND output_table <> '' AND kind IN ('sql', 'pyspark')
      AND status IN ('succeeded', 'failed') AND submitted_at IS NOT NULL
)
