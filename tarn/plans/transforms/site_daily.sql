WITH RECURSIVE {{sensor_versions}}, located AS (
    SELECT *, (SELECT min(site) FROM registry g WHERE g.era = 'old' AND g.sensor_id = r.sensor_id) AS site
    FROM readings r WHERE era = 'old'
)
SELECT site, measured_at::DATE AS reading_day, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       sum(val) AS total, max(val) AS peak
FROM located GROUP BY ALL
