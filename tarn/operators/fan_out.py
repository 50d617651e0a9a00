"""A salted many-to-many join for cases where the output may be far larger than the inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.keyed import join_lookup
from tarn.session import materialize_observed

PAIRS_PER_TILE = 100_000_000
_MAX_TASKS = 50_000
_TILE_KEYS = ("left_part", "right_part")


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    most_pairs: int | None = None,
) -> DataFrame:
    """Inner join two DataFrames, limiting each task to roughly :data:`PAIRS_PER_TILE` output rows per join key.

    Adaptive query execution detects skew by input size, so a key with a moderate row count on both sides stays in one
    task regardless of its output size. This join salts such hot keys on both sides, splitting their output into tiles
    that are spread across tasks. Both inputs are scanned twice, unless ``most_pairs``, an upper bound on the number of
    matching pairs, is low enough to skip salting.
    """
    keys = list(keys)
    if most_pairs is not None and most_pairs <= PAIRS_PER_TILE:
        return left.join(right, keys)
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    count_exprs = F.count_if("is_left").alias("lefts"), F.count_if(
        ~F.col("is_left")
    ).alias("rights")
    key_counts = (
        tagged_keys.groupBy(*keys)
        .agg(*count_exprs)
        .filter(f"double(lefts) * rights > {PAIRS_PER_TILE}")
    )
    salt_counts = (
        F.ceil(F.col(f"{side}s") / PAIRS_PER_TILE**0.5).alias(f"{side}_parts")
        for side in ("left", "right")
    )
    hot_keys, metrics = materialize_observed(
        key_counts.select(*keys, *salt_counts),
        tiles=F.expr("sum(left_parts * right_parts)"),
    )
    if not metrics["rows"]:
        return left.join(right, keys)

    def add_salt(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        salted = join_lookup(df, hot_keys, keys).withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), F.col(f"{salt_col}s"))
        )
        replicated = salted.withColumn(
            other_salt_col,
            F.explode(F.sequence(F.lit(0), F.col(f"{other_salt_col}s") - 1)),
        )
        # An explicit partition count prevents AQE from coalescing these small partitions.
        return replicated.select(*df.columns, *_TILE_KEYS).repartition(
            min(metrics["tiles"], _MAX_TASKS), *keys, *_TILE_KEYS
        )

    hot_key_matches = (
        add_salt(left, *_TILE_KEYS)
        .join(add_salt(right, *reversed(_TILE_KEYS)), [*keys, *_TILE_KEYS])
        .drop(*_TILE_KEYS)
    )
    return (
        join_lookup(left, hot_keys, keys, "anti")
        .join(right, keys)
        .unionByName(hot_key_matches)
    )
