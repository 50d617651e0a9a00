WITH figures AS (
    SELECT date_trunc('hour', ts) AS hour_start, CASE WHEN json_valid(props) THEN props END::JSON AS j,
           CASE WHEN json_type(j, '$.k') IN ('BIGINT', 'UBIGINT') THEN try_cast(j ->> 'k' AS BIGINT) END AS k
    FROM events
)
SELECT hour_start, count(*) AS event_count, count(k) AS k_count, max(k) AS k_max, avg(k) AS k_mean
FROM figures GROUP BY hour_start
