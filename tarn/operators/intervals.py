"""An interval join that scales with the number of matches rather than quadratically with the rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.times import epoch_seconds
from tarn.operators.fan_out import join_in_tiles
from tarn.operators.keyed import join_lookup

_CELL_WIDTH_FACTOR = 8.0


def join_points_to_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    time_col: str,
) -> DataFrame:
    """Join each interval to the points with the same key where ``start_col <= time_col < end_col``.

    Both sides are binned by time and joined on the bin. Each interval uses the smallest bin size (1, 8, 64, ...
    seconds) at which it covers about two bins, and each point is replicated once per bin size used by its key. This
    avoids exploding a month-long interval into millions of bins or comparing a one-second interval to a month of points.
    """

    def to_bin_index(col_name: str) -> Column:
        return F.floor(epoch_seconds(F.col(col_name)) / F.col("cell_seconds"))

    duration = F.greatest(
        epoch_seconds(F.col(end_col)) - epoch_seconds(F.col(start_col)), F.lit(1)
    )
    sized_intervals = intervals.filter(F.col(start_col) < F.col(end_col)).withColumn(
        "cell_seconds",
        F.pow(_CELL_WIDTH_FACTOR, F.ceil(F.log(_CELL_WIDTH_FACTOR, duration))).cast(
            "bigint"
        ),
    )
    binned_intervals = sized_intervals.withColumn(
        "cell", F.explode(F.sequence(to_bin_index(start_col), to_bin_index(end_col)))
    )
    bin_sizes = sized_intervals.select(*keys, "cell_seconds").distinct()
    binned_points = join_lookup(points, bin_sizes, keys).withColumn(
        "cell", to_bin_index(time_col)
    )
    return (
        join_in_tiles(binned_intervals, binned_points, [*keys, "cell_seconds", "cell"])
        .filter(
            (F.col(start_col) <= F.col(time_col)) & (F.col(time_col) < F.col(end_col))
        )
        .drop("cell_seconds", "cell")
    )
