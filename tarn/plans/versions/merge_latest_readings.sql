WITH RECURSIVE {{sensor_versions}}, latest AS (
    SELECT era, sensor_id, {reading_id: reading_id, measured_at: measured_at, val: val} AS reading
    FROM readings WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY era, sensor_id
                               ORDER BY measured_at DESC, reading_id DESC, val DESC NULLS LAST) = 1
)
SELECT sensor_id, unnest(coalesce(n.reading, o.reading)),
       CASE WHEN o.era IS NULL THEN 'inserted'
            WHEN n.era IS NOT NULL AND n.reading IS DISTINCT FROM o.reading THEN 'updated' ELSE 'kept' END AS outcome
FROM (FROM latest WHERE era = 'old') o FULL JOIN (FROM latest WHERE era = 'new') n USING (sensor_id)
