WITH page AS (
    SELECT row_number() OVER (ORDER BY sum(l_quantity) DESC, l_orderkey)::INT AS place,
           l_orderkey, count(*) AS line_count, sum(l_quantity) AS quantity
    FROM lineitem WHERE l_quantity >= 30 AND l_returnflag = 'R' GROUP BY l_orderkey
    QUALIFY place <= 1000
)
SELECT *, count(*) OVER () >= 1000 AS truncated FROM page
