-- The readable events of every log, and per event type the last line of each id.
lines AS (
    SELECT log_id, file_no, line_no, j,
           CASE WHEN json_type(j, '$.Event') = 'VARCHAR'
                THEN regexp_replace(j ->> 'Event', '^.*?SparkListener', '') END AS type
    FROM (SELECT *, CASE WHEN json_valid(line) THEN line END::JSON AS j FROM (SELECT DISTINCT * FROM event_log))
), identified AS (
    SELECT *, CASE
        WHEN type IN ('JobStart', 'JobEnd') THEN j ->> 'Job ID'
        WHEN type LIKE 'Stage%' THEN (j ->> '/Stage Info/Stage ID') || '/' || (j ->> '/Stage Info/Stage Attempt ID')
        WHEN type IN ('TaskStart', 'TaskEnd') THEN j ->> '/Task Info/Task ID'
        WHEN type IN ('ExecutorAdded', 'ExecutorRemoved') THEN j ->> 'Executor ID'
        WHEN type = 'ExecutorExcluded' THEN j ->> 'executorId'
        WHEN type = 'BlockManagerAdded' THEN j ->> '/Block Manager ID/Executor ID'
        WHEN type = 'BlockUpdated' THEN (j ->> '/Block Updated Info/Block ID')
                                        || '/' || (j ->> '/Block Updated Info/Block Manager ID/Executor ID')
        WHEN type = 'UnpersistRDD' THEN j ->> 'RDD ID'
        WHEN type LIKE 'SQL%' THEN j ->> 'executionId'
        WHEN type = 'MiscellaneousProcessAdded' THEN j ->> 'processId'
        ELSE '' END AS id
    FROM lines WHERE type IS NOT NULL
), last_events AS MATERIALIZED (
    SELECT * FROM identified WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY log_id, type, id ORDER BY line_no DESC) = 1
), app_starts AS (
    SELECT log_id, j ->> 'App ID' AS app_id, j ->> 'App Attempt ID' AS attempt_id, j ->> 'App Name' AS app_name,
           j ->> 'User' AS user_name, try_cast(j ->> 'Timestamp' AS BIGINT) AS start_ms
    FROM last_events WHERE type = 'ApplicationStart'
), app_ends AS (
    SELECT log_id, try_cast(j ->> 'Timestamp' AS BIGINT) AS end_ms FROM last_events WHERE type = 'ApplicationEnd'
), settings AS (
    SELECT log_id, section.key AS section_name, entry.key AS setting, entry.value ->> '$' AS setting_value
    FROM (SELECT * FROM last_events WHERE type = 'EnvironmentUpdate') e,
         json_each(e.j) section, json_each(section.value) entry
    WHERE section.type = 'OBJECT' AND section.key IN ('JVM Information', 'Spark Properties', 'Hadoop Properties',
                                                      'System Properties', 'Metrics Properties', 'Classpath Entries')
), job_starts AS (
    SELECT log_id, line_no, id::BIGINT AS job_id, try_cast(j ->> 'Submission Time' AS BIGINT) AS submitted_ms,
           list_sort(list_distinct(coalesce(try_cast(j -> 'Stage IDs' AS BIGINT[]), []))) AS stage_ids,
           json_extract(j, '$."Stage Infos"[*]') AS infos, j ->> '/Properties/spark.sql.execution.id' AS execution_text,
           j ->> '/Properties/spark.jobGroup.id' AS job_group, j ->> '/Properties/spark.job.tags' AS job_tags
    FROM last_events WHERE type = 'JobStart'
), job_ends AS (
    SELECT log_id, id::BIGINT AS job_id, try_cast(j ->> 'Completion Time' AS BIGINT) AS completed_ms,
           j ->> '/Job Result/Result' AS result, j ->> '/Job Result/Exception/Message' AS message
    FROM last_events WHERE type = 'JobEnd'
), job_stages AS (
    SELECT log_id, job_id, unnest(stage_ids) AS stage_id FROM job_starts
), stage_events AS (
    SELECT log_id, line_no, type = 'StageCompleted' AS completed, j -> 'Stage Info' AS info,
           (info ->> 'Stage ID')::BIGINT AS stage_id, (info ->> 'Stage Attempt ID')::INT AS stage_attempt,
           info ->> 'Stage Name' AS stage_name, try_cast(info ->> 'Number of Tasks' AS INT) AS num_tasks,
           try_cast(info ->> 'Submission Time' AS BIGINT) AS submitted_ms,
           try_cast(info ->> 'Completion Time' AS BIGINT) AS completed_ms, info ->> 'Failure Reason' AS failure_reason
    FROM last_events WHERE type IN ('StageSubmitted', 'StageCompleted')
), tasks AS (
    SELECT log_id, id::BIGINT AS task_id, type = 'TaskEnd' AS ended, j -> 'Task Info' AS i, j -> 'Task Metrics' AS m,
           try_cast(j ->> 'Stage ID' AS BIGINT) AS stage_id, try_cast(j ->> 'Stage Attempt ID' AS INT) AS stage_attempt,
           i ->> 'Executor ID' AS executor_id, i ->> 'Host' AS host,
           try_cast(i ->> 'Launch Time' AS BIGINT) AS launch_ms, try_cast(i ->> 'Finish Time' AS BIGINT) AS finish_ms,
           j -> 'Task End Reason' AS ending, ending ->> 'Reason' AS reason, ending ->> 'Class Name' AS class_name,
           CASE WHEN NOT ended THEN 'RUNNING' WHEN reason = 'Success' THEN 'SUCCESS'
                WHEN reason = 'TaskKilled' THEN 'KILLED' ELSE 'FAILED' END AS status,
           try_cast(m ->> 'Executor Run Time' AS BIGINT) AS run_ms,
           try_cast(m ->> 'Executor CPU Time' AS BIGINT) AS cpu_ns,
           try_cast(m ->> 'JVM GC Time' AS BIGINT) AS gc_ms,
           try_cast(m ->> '/Input Metrics/Bytes Read' AS BIGINT) AS input_bytes,
           try_cast(m ->> '/Output Metrics/Bytes Written' AS BIGINT) AS output_bytes,
           try_cast(m ->> '/Shuffle Read Metrics/Remote Bytes Read' AS BIGINT) AS remote_bytes,
           try_cast(m ->> '/Shuffle Read Metrics/Local Bytes Read' AS BIGINT) AS local_bytes,
           try_cast(m ->> '/Shuffle Write Metrics/Shuffle Bytes Written' AS BIGINT) AS shuffle_write_bytes,
           try_cast(m ->> 'Disk Bytes Spilled' AS BIGINT) AS spill_bytes
    FROM last_events WHERE type IN ('TaskStart', 'TaskEnd')
    QUALIFY row_number() OVER (PARTITION BY log_id, id ORDER BY type = 'TaskEnd' DESC) = 1
), executors_added AS (
    SELECT log_id, id AS executor_id, j ->> '/Executor Info/Host' AS host,
           try_cast(j ->> '/Executor Info/Total Cores' AS INT) AS total_cores,
           try_cast(j ->> 'Timestamp' AS BIGINT) AS added_ms
    FROM last_events WHERE type = 'ExecutorAdded'
), executors_removed AS (
    SELECT log_id, line_no, id AS executor_id, j ->> 'Removed Reason' AS remove_reason,
           try_cast(j ->> 'Timestamp' AS BIGINT) AS removed_ms
    FROM last_events WHERE type = 'ExecutorRemoved'
), executions AS (
    SELECT s.log_id, s.id::BIGINT AS execution_id, s.j AS first_event, coalesce(u.j, s.j) AS final_event
    FROM last_events s
    LEFT JOIN last_events u ON u.type = 'SQLAdaptiveExecutionUpdate' AND u.log_id = s.log_id AND u.id = s.id
    WHERE s.type = 'SQLExecutionStart'
), plan_tree AS (
    SELECT log_id, execution_id, '0' AS node_path, 0 AS node_depth, final_event -> 'sparkPlanInfo' AS node
    FROM executions WHERE json_type(final_event, '$.sparkPlanInfo') = 'OBJECT'
    UNION ALL
    SELECT log_id, execution_id, node_path || '.' || (generate_subscripts(json_extract(node, '$.children[*]'), 1) - 1),
           node_depth + 1, unnest(json_extract(node, '$.children[*]'))
    FROM plan_tree
)
