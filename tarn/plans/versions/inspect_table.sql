WITH RECURSIVE {{sensor_versions}}, cells AS (
    SELECT unnest(['reading_id', 'sensor_id', 'measured_at', 'val', 'quality', 'note']) AS column_name,
           unnest([1, 2, 3, 4, 5, 6]) AS ordinal,
           unnest(['bigint', 'bigint', 'timestamp_ntz', 'double', 'string', 'string']) AS data_type,
           unnest([reading_id::TEXT, sensor_id::TEXT, measured_at::TEXT, (val + 0)::TEXT, quality, note]) AS text,
           unnest([reading_id, sensor_id, NULL, val, NULL, NULL]::DOUBLE[]) AS number
    FROM readings WHERE era = 'new'
)
SELECT column_name, ordinal, data_type, count(*) AS row_count, count(text) AS filled,
       if(data_type = 'double', count(DISTINCT number), count(DISTINCT text)) AS distinct_count,
       avg(number) AS mean_value, stddev_samp(number) AS stddev_value, min(number) AS min_value,
       max(number) AS max_value
FROM cells GROUP BY column_name, ordinal, data_type
