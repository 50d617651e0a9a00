SELECT split_part(table_name, '.', 1) AS catalog_name, split_part(table_name, '.', 2) AS namespace_name,
       count(*) FILTER (table_type IS DISTINCT FROM 'VIEW') AS tables, count(*) FILTER (table_type = 'VIEW') AS views
FROM catalog_tables WHERE table_name LIKE '%.%.%' GROUP BY ALL
