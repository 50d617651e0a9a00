SELECT user_id, row_number() OVER ordered AS seq_no, event_id, ts, lag(value) OVER ordered AS previous_value,
       avg(value) OVER (ordered ROWS 6 PRECEDING) AS moving_mean,
       sum(value) OVER (ordered ROWS UNBOUNDED PRECEDING) AS running_sum
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW ordered AS (PARTITION BY user_id ORDER BY ts, event_id, value NULLS FIRST)
