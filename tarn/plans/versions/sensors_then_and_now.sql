WITH RECURSIVE {{sensor_versions}}
SELECT sensor_id, (SELECT min(site) FROM registry WHERE era = 'new' AND sensor_id = r.sensor_id) AS site,
       count(*) FILTER (era = 'old') AS old_readings, count(*) FILTER (era = 'new') AS new_readings,
       avg(val) FILTER (era = 'old') AS old_mean, avg(val) FILTER (era = 'new') AS new_mean,
       count(DISTINCT reading_id) FILTER (reading_id NOT IN (SELECT reading_id FROM readings WHERE era = 'new'))
           AS dropped_readings
FROM readings r WHERE sensor_id IS NOT NULL GROUP BY sensor_id
