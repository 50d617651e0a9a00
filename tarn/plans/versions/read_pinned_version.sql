WITH RECURSIVE {{sensor_versions}}
SELECT reading_id, sensor_id, measured_at, val, quality FROM readings WHERE era = 'old'
