SELECT l_returnflag, l_linestatus, grouping(l_returnflag) = 1 AS all_flags, grouping(l_linestatus) = 1 AS all_statuses,
       count(*) AS line_count, sum(l_quantity) AS quantity
FROM lineitem GROUP BY CUBE (l_returnflag, l_linestatus)
