WITH page AS (
    SELECT row_number() OVER (ORDER BY o_orderpriority NULLS FIRST, o_totalprice DESC NULLS LAST, o_orderkey)::INT
    AS place,
           o_orderkey, o_custkey, o_totalprice
    FROM orders WHERE o_orderstatus <> 'F' AND o_orderdate >= TIMESTAMP '1997-01-01'
    QUALIFY place <= 100
)
SELECT *, count(*) OVER () >= 100 AS truncated FROM page
