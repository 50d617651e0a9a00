"""Tests for tracing lineage from specific dataset versions."""

from __future__ import annotations

import pytest

from tarn.errors import InvalidRequest, NotFound
from tarn.lineage.versions import rolled_back_lineage, trace_lineage
from tests.builders import run, snapshot, table, collect_sorted_tuples


@pytest.fixture
def runs(spark):
    return table(
        spark,
        "transform_runs",
        run(
            "a1",
            reads=[("t", "2"), ("b", "1"), None],
            output_table="a",
            output_snapshot_id="1",
        ),
        run(
            "b1",
            reads=[("a", "1"), ("t", None)],
            output_table="b",
            output_snapshot_id="1",
        ),
        run("c1", reads=[("t", "1")], output_table="c", output_snapshot_id="1"),
        run("lost", reads=[("t", "2")], output_table="d", status="failed"),
    )


def test_trace_lineage_supports_both_directions_and_terminates_on_cycles(runs):
    assert collect_sorted_tuples(trace_lineage(runs, "b", "1")) == [
        ("a", "1", 1),
        ("b", "1", 0),
        ("t", "2", 2),
    ]
    downstream_versions = collect_sorted_tuples(
        trace_lineage(runs, "t", direction="downstream")
    )
    assert downstream_versions == [
        ("a", "1", 1),
        ("b", "1", 2),
        ("c", "1", 1),
        ("t", "1", 0),
        ("t", "2", 0),
    ]
    with pytest.raises(NotFound):
        trace_lineage(runs, "t", "404")
    with pytest.raises(InvalidRequest):
        trace_lineage(runs, "t", direction="sideways")


def test_finds_versions_derived_from_rolled_back_commits(spark, runs):
    commits = [
        (1, None, "create", 0),
        (2, 1, "append", 1),
        (3, 2, "append", 1),
        (4, 1, "append", 2),
    ]
    commits += [(5, 404, "append", 3), (6, None, "create", 1, "other")]
    snapshots = table(
        spark, "table_snapshots", *(snapshot(*commit) for commit in commits)
    )
    affected_versions = collect_sorted_tuples(rolled_back_lineage(runs, snapshots))
    assert affected_versions == [
        ("a", "1", 1, 2),
        ("b", "1", 2, 2),
        ("t", "2", 0, 2),
        ("t", "3", 0, 3),
    ]
