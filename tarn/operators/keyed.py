"""Per-key operators that are robust to data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUM_SALT_BUCKETS = 256


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("winner")
    )
    return latest.select(*keys, "winner.*")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key according to ``order_by``, with their 1-based rank in ``place``.

    Spark applies the limit within each task before the shuffle, but only up to a configured threshold. For larger
    ``n``, rows are first ranked within salt buckets, which bounds the input to each key's final task.
    """

    def rank_and_limit(df: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys, *salt_cols).orderBy(*order_by)
        )
        return df.withColumn("place", rank).filter(F.col("place") <= n)

    if n > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = rank_and_limit(
            rows, F.pmod(F.xxhash64(*rows.columns), F.lit(_NUM_SALT_BUCKETS))
        )
    return rank_and_limit(rows)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup aggregated on the join keys. ``how`` is inner, left, semi or anti.

    Adaptive query execution only splits a skewed partition if both join inputs come directly from a shuffle. An
    aggregate on the join key does not, because the join reuses its partitioning. Null-safe keys are hashed differently
    from grouping keys, so a null-safe comparison forces a separate shuffle on each side. Null keys still never match.
    """
    renamed = lookup.dropna(subset=list(keys)).withColumnsRenamed(
        {key: f"lookup_{key}" for key in keys}
    )
    joined = rows.join(
        renamed, [F.col(key).eqNullSafe(F.col(f"lookup_{key}")) for key in keys], how
    )
    return joined.drop(*(f"lookup_{key}" for key in keys))


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side of the join is broadcast.

    Broadcasts go through the driver, so looping over tables just below the threshold sends it their combined size.
    """
    return df.hint("merge")
