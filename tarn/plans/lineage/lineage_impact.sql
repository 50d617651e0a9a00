WITH RECURSIVE {{table_paths}}
SELECT table_name, count(*) FILTER (hops = 1) AS direct_tables, count(*) FILTER (target <> source) AS downstream_tables,
       coalesce(max(hops) FILTER (target <> source), 0) AS farthest_hops,
       count(*) FILTER (target = source) > 0 AS on_cycle
FROM names LEFT JOIN paths ON source = table_name GROUP BY table_name
