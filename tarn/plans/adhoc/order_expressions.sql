SELECT o_orderkey, lower(trim(regexp_replace(o_orderpriority, '^[^-]*-', ''), ' ')) AS priority_word,
       length(o_orderpriority)::INT AS priority_length, date_trunc('month', o_orderdate)::DATE AS order_month,
       isodow(o_orderdate)::INT AS iso_weekday, round(o_totalprice) AS whole_price
FROM orders
