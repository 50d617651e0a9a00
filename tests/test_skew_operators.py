"""Tests comparing skew-safe operators with plain Python reference implementations."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest
from tarn.operators import fan_out
from tarn.operators.intervals import join_points_to_intervals
from tarn.operators.keyed import top_n_per_key, join_lookup, latest_per_key
from tarn.operators.quantiles import (
    NEAREST_RANK,
    as_fractions,
    exact_quantiles,
    quantiles_by_histogram,
)
from tests.builders import at, frame, get_physical_plan, settings, collect_sorted_tuples

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_latest_per_key_returns_entire_latest_row(spark):
    values = [("a", 1, "old"), ("a", 2, None), ("a", None, "x"), (None, None, "y")]
    df = frame(spark, "k string, t int, v string", values)
    assert collect_sorted_tuples(latest_per_key(df, ["k"], ["t"])) == [
        (None, None, "y"),
        ("a", 2, None),
    ]


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_key_handles_small_and_large_n(spark, count):
    df = spark.range(3000).selectExpr("int(id >= 2500) AS k", "id")
    group_stats = {0: (2499, 2500), 1: (2999, 500)}
    expected = [
        (k, max_id - offset, offset + 1)
        for k, (max_id, size) in group_stats.items()
        for offset in range(min(count, size))
    ]
    assert collect_sorted_tuples(
        top_n_per_key(df, ["k"], [F.desc("id")], count)
    ) == sorted(expected)


def test_top_n_per_key_prunes_before_shuffle(spark):
    plan = get_physical_plan(
        top_n_per_key(
            spark.range(100).selectExpr("id % 2 AS k", "id"), ["k"], [F.asc("id")], 3
        )
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_join_lookup_allows_aqe_skew_join_optimization(spark):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 < 9, 0, id) AS k", "xxhash64(id) AS payload"
    )
    key_counts = df.groupBy("k").count()
    with settings(spark, LOW_SKEW_THRESHOLD_CONF):
        assert "skew=true" in get_physical_plan(
            join_lookup(df, key_counts, ["k"]), run=True
        )
        assert "skew=true" not in get_physical_plan(df.join(key_counts, "k"), run=True)


def test_tiled_join_distributes_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(fan_out, "PAIRS_PER_TILE", 400)
    left, right = (
        spark.range(200).selectExpr(
            "if(id < 150, 0, nullif(id, 199)) AS k", f"id AS {alias}"
        )
        for alias in "ab"
    )
    joined = fan_out.join_in_tiles(left, right, ["k"])
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(left.join(right, "k"))
    assert max(
        collect_sorted_tuples(joined.groupBy(F.spark_partition_id()).count(), "count")
    ) < (150 * 150 / 8,)


def test_join_lookup_never_matches_null_keys(spark):
    df = frame(spark, "k int", [(None,), (0,), (1,)])
    lookup = frame(spark, "k int, v string", [(None, "null"), (0, "zero")])
    assert collect_sorted_tuples(join_lookup(df, lookup, ["k"], "left")) == [
        (None, None),
        (0, "zero"),
        (1, None),
    ]


@pytest.mark.parametrize("sortable_rows", [0, 10, 10_000])
def test_exact_quantiles_of_small_and_large_groups(spark, sortable_rows):
    rng = random.Random(2)
    groups = {
        "heavy tail": [int(rng.paretovariate(0.4)) for _ in range(900)],
        "crowded": [2**62 + rng.randrange(50) for _ in range(97)]
        + [-(2**63), 2**63 - 1, 0],
        "ties": [7] * 40 + [None] * 5,
        "tiny": [3, 1, 2],
        "no values": [None] * 20,
    }
    percents = [0, 5, 29, 50, 95, 100]
    records = [(key, value, None) for key, values in groups.items() for value in values]
    df = frame(spark, "k string, v bigint, none bigint", records)
    actual = exact_quantiles(
        df, ["k"], ["v", "none"], [percent / 100 for percent in percents], sortable_rows
    )
    expected = []
    for key, values in groups.items():
        sorted_values = sorted(value for value in values if value is not None) or [None]
        quantile_values = [
            sorted_values[
                min(percent * len(sorted_values) // 100, len(sorted_values) - 1)
            ]
            for percent in percents
        ]
        expected.append((key, quantile_values, [None] * len(percents)))
    assert collect_sorted_tuples(actual) == sorted(expected)


def test_histogram_quantiles_handle_infinities_and_nan(spark):
    sorted_values = [
        -math.inf,
        -1.7e308,
        -1.0,
        0.0,
        5e-324,
        1.0,
        1.0000000000000002,
        1.7e308,
        math.inf,
        math.nan,
    ]
    quantiles = [Fraction(rank, 10) for rank in range(1, 11)]
    df = frame(spark, "v double", [(value,) for value in reversed(sorted_values)])
    actual = collect_sorted_tuples(
        quantiles_by_histogram(df, ["v"], quantiles, NEAREST_RANK, F.lit(0)),
        "quantile_no",
        "value",
    )
    assert [repr(value) for _, value in actual] == list(map(repr, sorted_values))


@pytest.mark.parametrize("quantiles", [[], [1.5], [-0.1], ["half"]])
def test_invalid_quantiles_are_rejected(quantiles):
    with pytest.raises(InvalidRequest):
        as_fractions(quantiles)


def test_interval_join_finds_each_match_once(spark):
    rng = random.Random(3)
    starts = [rng.randrange(5000) / 8 for _ in range(120)]
    lengths = [-1, 0, 0.001, 0.125, 3, 200, 90_000]
    intervals = [
        (rng.choice("ab"), at(start), at(start + rng.choice(lengths)))
        for start in starts
    ]
    points = [
        (rng.choice("ab"), at(start + rng.choice([0, 0.125, 7]))) for start in starts
    ]
    joined = join_points_to_intervals(
        frame(spark, "k string, start timestamp_ntz, end timestamp_ntz", intervals),
        frame(spark, "k string, time timestamp_ntz", points),
        ["k"],
        "start",
        "end",
        "time",
    )
    expected = [
        (*interval, time)
        for interval in intervals
        for key, time in points
        if key == interval[0] and interval[1] <= time < interval[2]
    ]
    assert collect_sorted_tuples(joined) == sorted(expected)
    assert "NestedLoop" not in get_physical_plan(
        joined
    ) and "Cartesian" not in get_physical_plan(joined)


def test_high_precision_quantiles_are_exact_or_rejected(spark):
    assert as_fractions([0.9999996]) == [Fraction(9999996, 10**7)]
    df = spark.range(1000).selectExpr("0 AS k", "id AS v")
    for sortable_rows in (10, 10_000):
        assert exact_quantiles(
            df, ["k"], ["v"], ["0.499999999999999999"], sortable_rows
        ).first().v == [499]
    with pytest.raises(InvalidRequest):
        as_fractions(["1e-19"])
