WITH runs AS (
    SELECT DISTINCT run_id, rerun_of, output_snapshot_id, coalesce(inputs, []) AS inputs FROM transform_runs
    WHERE status = 'succeeded' AND output_snapshot_id IN (SELECT snapshot_id::TEXT FROM output_rows)
), sides AS (
    SELECT r.run_id, o.run_id AS original_id, r.inputs IS NOT DISTINCT FROM o.inputs AS same_inputs,
           len(list_filter(o.inputs, lambda i: coalesce(i.as_of_version, '') = '')) = 0 AS all_pinned,
           unnest([o.output_snapshot_id, r.output_snapshot_id]) AS snapshot, unnest([1, -1]) AS sign
    FROM runs r JOIN runs o ON o.run_id = r.rerun_of
), balances AS (
    SELECT run_id, original_id, same_inputs, all_pinned, row_id, label, val, sum(sign) AS surplus
    FROM sides JOIN output_rows ON snapshot_id::TEXT = snapshot GROUP BY ALL
)
SELECT run_id, original_id, sum(greatest(surplus, 0))::BIGINT AS only_original,
       sum(greatest(-surplus, 0))::BIGINT AS only_rerun, bool_and(surplus = 0) AS identical, same_inputs, all_pinned
FROM balances GROUP BY ALL
