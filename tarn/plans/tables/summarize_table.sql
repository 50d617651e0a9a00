WITH numbers AS (
    SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev,
           list(v ORDER BY v) FILTER (v IS NOT NULL) AS sorted
    FROM (SELECT COLUMNS(* EXCLUDE (l_returnflag, l_linestatus, l_shipdate))::DOUBLE FROM lineitem)
         UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
), texts AS (
    SELECT column_name, count(v) AS n, min(v) AS lowest, max(v) AS highest
    FROM (SELECT l_returnflag, l_linestatus FROM lineitem) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name
)
SELECT column_name, unnest(['count', 'mean', 'stddev', 'min', '25%', '50%', '75%', 'max']) AS statistic,
       unnest([n, mean, stddev, sorted[1], sorted[(n + 3) // 4], sorted[(n + 1) // 2], sorted[(3 * n + 3) // 4],
               sorted[n]]) AS num_value,
       NULL::VARCHAR AS text_value
FROM numbers
UNION ALL
SELECT column_name, unnest(['count', 'min', 'max']), unnest([n, NULL, NULL]), unnest([NULL, lowest, highest]) FROM texts
