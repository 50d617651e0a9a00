WITH a AS (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1996),
     b AS (SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1997)
SELECT set_op, o_custkey, count(*) AS copies
FROM (SELECT 'union_all' AS set_op, * FROM (SELECT * FROM a UNION ALL SELECT * FROM b)
      UNION ALL SELECT 'union', * FROM (SELECT * FROM a UNION SELECT * FROM b)
      UNION ALL SELECT 'intersect', * FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
      UNION ALL SELECT 'except', * FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
GROUP BY ALL
