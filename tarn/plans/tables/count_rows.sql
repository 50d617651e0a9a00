SELECT 'all' AS filter_name, count(*) AS row_count FROM lineitem
UNION ALL SELECT 'returned', count(*) FROM lineitem WHERE l_returnflag = 'R'
UNION ALL SELECT 'discounted_1998', count(*) FROM lineitem WHERE l_discount > 0.05 AND year(l_shipdate) = 1998
UNION ALL SELECT 'negative_quantity', count(*) FROM lineitem WHERE l_quantity < 0
