SELECT o_custkey, o_orderkey, o_totalprice,
       row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey)::INT AS place,
       rank() OVER by_price::INT AS price_rank, dense_rank() OVER by_price::INT AS dense_price_rank
FROM orders WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL
WINDOW by_price AS (PARTITION BY o_custkey ORDER BY o_totalprice DESC)
QUALIFY place <= 3
