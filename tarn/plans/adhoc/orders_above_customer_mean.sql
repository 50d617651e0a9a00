SELECT * FROM (
    SELECT o_orderkey, o_custkey, o_totalprice,
           (SELECT avg(o_totalprice) FROM orders other WHERE other.o_custkey = own.o_custkey) AS customer_mean
    FROM orders own)
WHERE o_totalprice - customer_mean > 0.000001
