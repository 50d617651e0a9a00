SELECT o_orderpriority, count(*) FILTER (returned) AS with_return, count(*) FILTER (NOT returned) AS without_return
FROM (SELECT *, EXISTS (FROM lineitem WHERE l_orderkey = o_orderkey AND l_returnflag = 'R') AS returned FROM orders)
GROUP BY o_orderpriority
