WITH RECURSIVE {{log_events}}, latest AS (
    SELECT app_id, app_name, start_ms, end_ms, count(*) OVER (PARTITION BY app_id) AS attempts
    FROM app_starts LEFT JOIN app_ends USING (log_id) WHERE app_id IS NOT NULL AND start_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY app_id ORDER BY start_ms DESC, log_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY end_ms DESC, app_id)::INT AS place, * FROM latest
WHERE start_ms BETWEEN epoch_ms(TIMESTAMP '2025-03-05') AND epoch_ms(TIMESTAMP '2025-04-20')
  AND end_ms BETWEEN epoch_ms(TIMESTAMP '2025-03-08') AND epoch_ms(TIMESTAMP '2025-04-25')
QUALIFY place <= 100
