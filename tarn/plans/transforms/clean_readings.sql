WITH RECURSIVE {{sensor_versions}}
SELECT DISTINCT reading_id, sensor_id, measured_at, val, lower(trim(quality, ' ')) AS quality
FROM readings WHERE era = 'new' AND sensor_id IS NOT NULL AND measured_at IS NOT NULL AND val IS NOT NULL
