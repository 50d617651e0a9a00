WITH RECURSIVE {{log_events}}, copies AS (
    SELECT log_id, line_no, j -> 'Block Updated Info' AS b, b ->> '/Block Manager ID/Executor ID' AS executor_id,
           try_cast(regexp_extract(b ->> 'Block ID', '^rdd_(\d+)_(\d+)$', 1) AS BIGINT) AS rdd_id,
           try_cast(regexp_extract(b ->> 'Block ID', '^rdd_(\d+)_(\d+)$', 2) AS BIGINT) AS block_index,
           coalesce(try_cast(b ->> 'Memory Size' AS BIGINT), 0) AS memory,
           coalesce(try_cast(b ->> 'Disk Size' AS BIGINT), 0) AS disk
    FROM last_events WHERE type = 'BlockUpdated'
), held AS (
    SELECT * FROM copies c
    WHERE rdd_id IS NOT NULL AND (memory > 0 OR disk > 0) AND NOT EXISTS (
        FROM last_events e WHERE e.type IN ('ExecutorRemoved', 'UnpersistRDD') AND e.log_id = c.log_id
        AND e.line_no > c.line_no AND e.id = if(e.type = 'UnpersistRDD', c.rdd_id::TEXT, c.executor_id))
), named AS (
    SELECT log_id, (r ->> 'RDD ID')::BIGINT AS rdd_id, r ->> 'Name' AS rdd_name,
           try_cast(r ->> 'Number of Partitions' AS INT) AS num_partitions
    FROM (SELECT log_id, line_no, unnest(json_extract(info, '$."RDD Info"[*]')) AS r FROM stage_events)
    QUALIFY row_number() OVER (PARTITION BY log_id, rdd_id ORDER BY line_no DESC) = 1
), datasets AS (
    SELECT log_id, rdd_id, count(DISTINCT block_index) AS cached_partitions, sum(memory)::BIGINT AS rdd_memory_bytes,
           sum(disk)::BIGINT AS rdd_disk_bytes
    FROM held GROUP BY ALL
)
SELECT log_id, rdd_id, executor_id, rdd_name, num_partitions, cached_partitions, rdd_memory_bytes, rdd_disk_bytes,
       count(*) AS blocks, sum(memory)::BIGINT AS memory_bytes, sum(disk)::BIGINT AS disk_bytes
FROM held JOIN datasets USING (log_id, rdd_id) LEFT JOIN named USING (log_id, rdd_id) GROUP BY ALL
