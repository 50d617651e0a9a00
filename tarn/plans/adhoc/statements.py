"""Spark SQL statements for the ad hoc reports."""

LARGE_RETURNS = """
SELECT l_orderkey, count(*) AS line_count, sum(l_quantity) AS quantity
FROM lineitem
WHERE l_quantity >= :min_quantity AND l_returnflag = :flag
GROUP BY l_orderkey
ORDER BY quantity DESC, l_orderkey
"""

# Pre-aggregate before each join, so a skewed order or customer key contributes only one row.
REVENUE_BY_NATION = """
WITH per_order AS (
    SELECT l_orderkey, count(*) AS line_count, sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem GROUP BY l_orderkey
), per_customer AS (
    SELECT o_custkey, sum(line_count) AS line_count, sum(revenue) AS revenue
    FROM per_order JOIN orders ON l_orderkey = o_orderkey GROUP BY o_custkey
)
SELECT n_name, sum(line_count) AS line_count, sum(revenue) AS revenue
FROM per_customer JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
GROUP BY n_name
"""

DOCUMENTS_AND_LABELS = """
SELECT coalesce(d.doc_id, l.doc_id) AS doc_id, d.lang, l.quality,
       CASE WHEN l.doc_id IS NULL THEN 'document_only' WHEN d.doc_id IS NULL THEN 'label_only' ELSE 'both' END AS side
FROM documents d FULL JOIN labels l ON d.doc_id = l.doc_id
"""

ORDERS_BY_RETURN = """
WITH returned AS (SELECT DISTINCT l_orderkey FROM lineitem WHERE l_returnflag = 'R')
SELECT o_orderpriority, count(l_orderkey) AS with_return, count_if(l_orderkey IS NULL) AS without_return
FROM orders LEFT JOIN returned ON l_orderkey = o_orderkey
GROUP BY o_orderpriority
"""

# Explode the bands into fixed-width price bins to turn the range join into an equi-join for any number of bands.
PARTS_BY_PRICE_BAND = """
WITH bands(band, low, high) AS (VALUES ('low', 0, 950), ('mid', 950, 1000), ('high', 1000, 100000)),
cells AS (SELECT *, explode(sequence(floor(low / :cell), floor(high / :cell))) AS cell FROM bands),
totals AS (
    SELECT band, count(*) AS part_count, avg(p_retailprice) AS mean_price
    FROM part JOIN cells ON floor(p_retailprice / :cell) = cell AND p_retailprice >= low AND p_retailprice < high
    GROUP BY band
)
SELECT band, coalesce(part_count, 0) AS part_count, mean_price FROM bands LEFT JOIN totals USING (band)
"""

# Duplicate each purchase as a marker row that sorts after all events with the same timestamp.
PURCHASE_TIMELINE = """
SELECT event_id, user_id, ts, explode(if(event_type = 'purchase', array(false, true), array(false))) AS is_marker
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
"""

# This query and MOVING_WINDOW read "sliced", which splits skewed user keys into slices (see tarn.operators.running).
# Windows are partitioned by slice, and aggregates from earlier slices are carried forward.
PREVIOUS_PURCHASE = """
WITH inside AS (
    SELECT *, max(if(is_marker, struct(ts, event_id), NULL))
              OVER (PARTITION BY user_id, slice ORDER BY ts, is_marker ROWS UNBOUNDED PRECEDING) AS nearby
    FROM sliced
), carried AS (
    SELECT user_id, slice,
           max(max(if(is_marker, struct(ts, event_id), NULL)))
           OVER (PARTITION BY user_id ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
    FROM sliced WHERE slice IS NOT NULL GROUP BY user_id, slice
)
SELECT event_id, user_id, ts,
       greatest(nearby, earlier).event_id AS purchase_id, greatest(nearby, earlier).ts AS purchase_ts
FROM inside LEFT JOIN carried USING (user_id, slice) WHERE NOT is_marker
UNION ALL
SELECT event_id, user_id, ts, NULL, NULL FROM events WHERE user_id IS NULL OR ts IS NULL
"""

# The first rows of a slice need up to six lookback values from earlier slices; "tail" holds them, latest first.
MOVING_WINDOW = """
WITH inside AS (
    SELECT user_id, slice, event_id, ts,
           row_number() OVER ordered AS place, lag(value) OVER ordered AS previous,
           sum(value) OVER so_far AS slice_sum, sum(value) OVER recent AS recent_sum,
           count(value) OVER recent AS recent_count
    FROM sliced
    WINDOW ordered AS (PARTITION BY user_id, slice ORDER BY ts, event_id, value),
           so_far AS (PARTITION BY user_id, slice ORDER BY ts, event_id, value ROWS UNBOUNDED PRECEDING),
           recent AS (PARTITION BY user_id, slice ORDER BY ts, event_id, value ROWS 6 PRECEDING)
), from_end AS (
    SELECT user_id, slice, value,
           row_number() OVER (PARTITION BY user_id, slice ORDER BY ts DESC, event_id DESC, value DESC) AS back
    FROM sliced WHERE slice IS NOT NULL
), summaries AS (
    SELECT user_id, slice, count(*) AS slice_rows, sum(value) AS slice_total,
           sort_array(collect_list(struct(back, value)) FILTER (WHERE back <= 6)).value AS last_values
    FROM from_end GROUP BY user_id, slice
), carried AS (
    SELECT user_id, slice, sum(slice_rows) OVER earlier AS rows_before, sum(slice_total) OVER earlier AS sum_before,
           flatten(reverse(collect_list(last_values) OVER nearby)) AS tail
    FROM summaries
    WINDOW earlier AS (PARTITION BY user_id ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           nearby AS (PARTITION BY user_id ORDER BY slice ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
), joined AS (
    SELECT *, array_compact(slice(tail, 1, greatest(7 - place, 0))) AS borrowed
    FROM inside LEFT JOIN carried USING (user_id, slice)
)
SELECT user_id, coalesce(rows_before, 0) + place AS seq_no, event_id, ts,
       if(place = 1, get(tail, 0), previous) AS previous_value,
       try_divide(coalesce(recent_sum, 0) + coalesce(reduce(borrowed, 0D, (total, x) -> total + x), 0),
                  recent_count + coalesce(array_size(borrowed), 0)) AS moving_mean,
       coalesce(sum_before + slice_sum, sum_before, slice_sum) AS running_sum
FROM joined
"""

DAILY_USERS = """
SELECT date(ts) AS event_day, event_type, count(*) AS event_count, count(DISTINCT user_id) AS user_count
FROM events GROUP BY ALL
"""

# Pre-aggregate to the finest grain, so the cube does not replicate every line item for each grouping set.
# Spark's CUBE returns no grand total row for an empty table, so that row is aggregated separately.
QUANTITY_CUBE = """
WITH finest AS (
    SELECT l_returnflag, l_linestatus, count(*) AS line_count, sum(l_quantity) AS quantity FROM lineitem GROUP BY ALL
)
SELECT l_returnflag, l_linestatus, grouping(l_returnflag) = 1 AS all_flags, grouping(l_linestatus) = 1 AS all_statuses,
       sum(line_count) AS line_count, sum(quantity) AS quantity
FROM finest GROUP BY CUBE (l_returnflag, l_linestatus) HAVING grouping_id() < 3
UNION ALL
SELECT NULL, NULL, true, true, coalesce(sum(line_count), 0), sum(quantity) FROM finest
"""

# Spark pushes the limit on "place" below the shuffle, so each task shuffles at most three rows per customer.
LARGEST_ORDERS = """
WITH ranked AS (
    SELECT o_custkey, o_orderkey, o_totalprice,
           row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC, o_orderkey) AS place
    FROM orders WHERE o_custkey IS NOT NULL AND o_totalprice IS NOT NULL
)
SELECT *, rank() OVER by_price AS price_rank, dense_rank() OVER by_price AS dense_price_rank
FROM ranked WHERE place <= 3
WINDOW by_price AS (PARTITION BY o_custkey ORDER BY o_totalprice DESC)
"""

# Derive all four set operations from per-customer counts, so the orders are scanned and shuffled only once.
CUSTOMER_SETS = """
WITH membership AS (
    SELECT o_custkey, count_if(year(o_orderdate) = 1996) AS a, count_if(year(o_orderdate) = 1997) AS b
    FROM orders WHERE o_orderdate >= TIMESTAMP_NTZ '1996-01-01' AND o_orderdate < TIMESTAMP_NTZ '1998-01-01'
    GROUP BY o_custkey
), results AS (
    SELECT o_custkey, stack(4, 'union_all', a + b, 'union', 1L, 'intersect', bigint(a > 0 AND b > 0),
                               'except', bigint(b = 0)) AS (set_op, copies)
    FROM membership
)
SELECT set_op, o_custkey, copies FROM results WHERE copies > 0
"""

ORDER_EXPRESSIONS = """
SELECT o_orderkey,
       lower(trim(substr(o_orderpriority, instr(o_orderpriority, '-') + 1))) AS priority_word,
       length(o_orderpriority) AS priority_length,
       trunc(o_orderdate, 'MONTH') AS order_month,
       weekday(o_orderdate) + 1 AS iso_weekday,
       round(o_totalprice) AS whole_price
FROM orders
"""

# from_json ignores trailing content, so validate props by embedding it both in an object, before another field, and
# in an array. Only a single complete JSON value parses in both.
HOURLY_JSON_METRICS = """
WITH parsed AS (
    SELECT CAST(date(ts) AS timestamp_ntz) + make_dt_interval(0, hour(ts)) AS hour_start,
           json_array_length('[' || props || ']') = 1 AS single,
           inline(array(from_json('{"value":' || props || ',"whole":true}', 'value struct<k: bigint>, whole boolean',
                                  map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))))
    FROM events
), figures AS (SELECT hour_start, if(whole AND single, value.k, NULL) AS k FROM parsed)
SELECT hour_start, count(*) AS event_count, count(k) AS k_count, max(k) AS k_max, avg(k) AS k_mean
FROM figures GROUP BY hour_start
"""

ARRAY_METRICS = """
SELECT vec_id,
       array_size(embedding) AS element_count,
       array_size(filter(embedding, x -> x > 0)) AS positive_count,
       reduce(embedding, 0D, (total, x) -> total + coalesce(double(x), 0)) AS element_sum,
       double(array_max(embedding)) AS element_max
FROM embeddings
"""

ORDERS_ABOVE_CUSTOMER_MEAN = """
WITH means AS (
    SELECT o_custkey AS customer, avg(o_totalprice) AS customer_mean
    FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
)
SELECT o_orderkey, o_custkey, o_totalprice, customer_mean
-- The null-safe comparison lets Spark split a hot customer; see tarn.operators.keyed.join_lookup.
FROM orders JOIN means ON o_custkey <=> customer
WHERE o_totalprice - customer_mean > 0.000001
"""
