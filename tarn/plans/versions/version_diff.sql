WITH RECURSIVE {{sensor_versions}}
SELECT reading_id, sensor_id, measured_at, val, quality,
       count(*) FILTER (era = 'old') AS old_count, count(*) FILTER (era = 'new') AS new_count
FROM readings GROUP BY ALL HAVING old_count <> new_count
