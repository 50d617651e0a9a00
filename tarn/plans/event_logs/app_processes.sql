WITH RECURSIVE {{log_events}}
SELECT log_id, id AS process_id, j ->> '/info/hostPort' AS host_port, try_cast(j ->> '/info/cores' AS INT) AS cores,
       try_cast(j ->> 'time' AS BIGINT) AS added_ms, log_id NOT IN (SELECT log_id FROM app_ends) AS is_active
FROM last_events WHERE type = 'MiscellaneousProcessAdded'
