"""Exact quantiles for groups of any size. Results are always values from the group, with no interpolation."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest
from tarn.functions.identifiers import quoted, top_level
from tarn.operators.keyed import join_lookup, union_all
from tarn.session import materialize, materialize_observed

MAX_SORTABLE_ROWS = 100_000
_NUM_BUCKETS = 4096
_MAX_BROADCAST_RANGES = 500_000
_MAX_DIGITS = 18

# SQL templates for the zero-based rank of quantile q among n sorted values, in exact integer arithmetic.
# Spark's task summaries use floor(q * n); percentile_disc uses the 1-based rank ceil(q * n).
FLOOR_RANK = "least({n} * q.numerator div q.denominator, {n} - 1)"
NEAREST_RANK = "greatest(({n} * q.numerator - 1) div q.denominator, 0)"


def as_fractions(quantiles: Sequence[float | str | Fraction]) -> list[Fraction]:
    """Validate quantiles and convert them to exact fractions, so that 0.29 of 100 values is rank 29, not 28.999."""
    try:
        fractions = [Fraction(str(quantile)) for quantile in quantiles]
    except ValueError as error:
        raise InvalidRequest(f"quantiles must be numbers; got {quantiles!r}") from error
    if not fractions or not all(0 <= fraction <= 1 for fraction in fractions):
        raise InvalidRequest(
            f"give at least one quantile, each from 0 to 1; got {quantiles!r}"
        )
    if any(fraction.denominator > 10**_MAX_DIGITS for fraction in fractions):
        raise InvalidRequest(
            f"a quantile may have at most {_MAX_DIGITS} decimal places; got {quantiles!r}"
        )
    return fractions


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    quantiles: Sequence[float | str | Fraction],
    max_sortable_rows: int = MAX_SORTABLE_ROWS,
) -> DataFrame:
    """Return one row per key, with an array of quantile values for each metric. Null values are ignored.

    Groups are counted first. Those with at most ``max_sortable_rows`` rows are sorted in memory, using one shuffle for
    all metrics. Larger groups use :func:`quantiles_by_histogram`. Keys must not be null. ``df`` is read more than once.
    """
    fractions = as_fractions(quantiles)
    large_groups = df.groupBy(*keys).count().filter(F.col("count") > max_sortable_rows)
    if large_groups.isEmpty():
        return _quantiles_by_sorting(df, keys, metrics, fractions)
    large_groups = materialize(
        large_groups.select(*keys, F.monotonically_increasing_id().alias("group_no"))
    )

    def pivot_metric(metric_idx: int, metric: str) -> Column:
        value = F.when(F.col("metric_no") == metric_idx, F.col("value"))
        return F.array(
            *(
                F.max(F.when(F.col("quantile_no") == i, value))
                for i in range(len(fractions))
            )
        ).alias(metric)

    quantile_values = quantiles_by_histogram(
        join_lookup(df, large_groups, keys),
        metrics,
        fractions,
        FLOOR_RANK,
        F.col("group_no"),
    )
    large_results = (
        quantile_values.groupBy("group_no")
        .agg(*starmap(pivot_metric, enumerate(metrics)))
        .join(large_groups, "group_no")
    )
    small_results = _quantiles_by_sorting(
        join_lookup(df, large_groups, keys, "anti"), keys, metrics, fractions
    )
    return small_results.unionByName(large_results.drop("group_no"))


def quantiles_by_histogram(
    df: DataFrame,
    metrics: Sequence[str],
    quantiles: Sequence[Fraction],
    rank_template: str,
    group_id: Column,
    series_stats: DataFrame | None = None,
) -> DataFrame:
    """Compute ``(group_no, metric_no, quantile_no, value)`` without sorting or shuffling the values.

    Each quantile starts with the full range of its metric within its group. Each iteration builds a histogram of that
    range and keeps the bucket containing the target rank, until one value remains. Only bucket counts are shuffled,
    and converged metrics are not read again. An iteration narrows a range by a factor of about 4,000, so a trillion
    uniformly distributed values take four iterations.

    Pass ``series_stats`` to skip the first scan. Its ``(series, n, low, high)`` rows hold the count, minimum and
    maximum of each series, identified by ``group_id * len(metrics) + metric_no``.
    """

    def unpivot_metrics(metric_indices: Sequence[int]) -> DataFrame:
        metric_array = F.array(*(top_level(metrics[i]) for i in metric_indices))
        values = df.select(
            group_id.cast("bigint").alias("group_no"),
            F.posexplode(metric_array).alias("place", "value"),
        )
        series = (
            F.col("group_no") * len(metrics)
            + F.lit(list(metric_indices))[F.col("place")]
        )
        return values.select(series.alias("series"), "value")

    ranks = F.expr(_quantile_ranks_sql(quantiles, rank_template, "n"))
    if series_stats is None:
        agg_exprs = (
            F.count("value").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        series_stats = (
            unpivot_metrics(range(len(metrics))).groupBy("series").agg(*agg_exprs)
        )
    ranges = series_stats.select(
        "series", "low", "high", F.posexplode(ranks).alias("quantile_no", "place")
    )
    is_converged = F.col("low").eqNullSafe(F.col("high"))
    metric_idx = F.expr(f"int(series % {len(metrics)})")
    converged_dfs = []
    while True:
        ranges, observed = materialize_observed(
            ranges, open_metrics=F.collect_set(F.when(~is_converged, metric_idx))
        )
        converged_dfs.append(ranges.filter(is_converged))
        if not observed["open_metrics"]:
            break
        should_broadcast = observed["rows"] <= _MAX_BROADCAST_RANGES
        ranges = _refine_ranges(
            unpivot_metrics(sorted(observed["open_metrics"])),
            ranges.filter(~is_converged),
            should_broadcast,
        )
    return (
        union_all(converged_dfs)
        .withColumn("metric_no", metric_idx)
        .selectExpr(
            f"series div {len(metrics)} AS group_no",
            "metric_no",
            "quantile_no",
            "low AS value",
        )
    )


def _quantile_ranks_sql(
    quantiles: Sequence[Fraction], rank_template: str, count_sql: str
) -> str:
    """Build a SQL array expression with the rank of each quantile among ``count_sql`` values."""
    # The numerator is a decimal, so that its product with the count cannot overflow.
    fractions = (
        f"struct({q.numerator}BD AS numerator, {q.denominator}L AS denominator)"
        for q in quantiles
    )
    return f"transform(array({', '.join(fractions)}), q -> {rank_template.format(n=count_sql)})"


def _quantiles_by_sorting(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    quantiles: Sequence[Fraction],
) -> DataFrame:
    def build_quantiles_sql(metric: str) -> str:
        ranks = _quantile_ranks_sql(quantiles, FLOOR_RANK, f"size({metric})")
        return f"transform({ranks}, place -> get({metric}, int(place))) AS {metric}"

    sorted_values = df.groupBy(*keys).agg(
        *(F.sort_array(F.collect_list(metric)).alias(metric) for metric in metrics)
    )
    return sorted_values.selectExpr(
        *keys, *(build_quantiles_sql(quoted(metric)) for metric in metrics)
    )


def _refine_ranges(
    values: DataFrame, ranges: DataFrame, should_broadcast: bool
) -> DataFrame:
    """Narrow each range to the bucket containing the target rank. Quantiles with the same range share a histogram."""
    # Endpoints get their own buckets to guarantee progress. A range whose width overflows is split by sign.
    bucket = F.expr(f"""CASE WHEN value = low THEN -1
                 WHEN value = high THEN {_NUM_BUCKETS + 1}
                 WHEN width < double('inf') THEN floor((value - low) / width * {_NUM_BUCKETS})
                 ELSE int(value > 0) END""")
    distinct_ranges = ranges.selectExpr(
        "series", "low", "high", "try_subtract(high, low) AS width"
    ).distinct()
    histogram = (
        values.join(
            F.broadcast(distinct_ranges) if should_broadcast else distinct_ranges,
            "series",
        )
        .filter("value BETWEEN low AND high")
        .groupBy("series", "low", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("bucket_low"),
            F.max("value").alias("bucket_high"),
        )
        .withColumn(
            "below",
            F.sum("n").over(Window.partitionBy("series", "low").orderBy("bucket"))
            - F.col("n"),
        )
    )
    return (
        histogram.join(ranges, ["series", "low"])
        .filter("place >= below AND place < below + n")
        .selectExpr(
            "series",
            "bucket_low AS low",
            "bucket_high AS high",
            "quantile_no",
            "place - below AS place",
        )
    )
