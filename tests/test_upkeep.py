"""Tests for detecting stale outputs and expirable snapshots."""

from __future__ import annotations

import random

from tarn.transforms.upkeep import find_expirable_snapshots, find_stale_outputs
from tests.builders import at, manifest, run, snapshot, table, collect_sorted_tuples


def test_staleness_depends_only_on_latest_successful_run(spark):
    snapshots = [snapshot(9, None, "create", 0), snapshot(2, 9, "append", 10)]
    runs = [
        run("old", 1, reads=[("t", "9")], output_table="caught_up"),
        run(
            "new",
            11,
            reads=[("t", "2"), ("never_written", None), None],
            output_table="caught_up",
        ),
        run("pinned", 20, reads=[("t", "9"), ("t", "9")], output_table="behind"),
        run("failed", 21, reads=[("t", "2")], output_table="behind", status="failed"),
        run("early", 9, reads=[("t", ""), ("t", None)], output_table="loose"),
        run("just_in_time", 10, reads=[("t", None)], output_table="fresh"),
        run("itself", 9, reads=[("t", "9")], output_table="t"),
    ]
    stale_df = find_stale_outputs(
        table(spark, "transform_runs", *runs, *runs),
        table(spark, "table_snapshots", *snapshots),
    )
    assert collect_sorted_tuples(
        stale_df, "run_id", "read_version", "current_snapshot_id"
    ) == [("early", None, 2), ("pinned", "9", 2)]


def test_snapshots_unreachable_from_retained_versions_are_expirable(spark):
    rng, snapshots_by_id = random.Random(4), {}
    for snapshot_id in range(600):
        parent_id = snapshot_id - (rng.randint(2, 9) if rng.random() < 0.05 else 1)
        snapshots_by_id[snapshot_id] = snapshot(
            snapshot_id,
            parent_id,
            "overwrite" if rng.random() < 0.02 else "append",
            snapshot_id,
        )
    reachable_ids = set()
    for snapshot_id in (70, 75, 330, *range(590, 600)):
        while snapshot_id in snapshots_by_id:
            reachable_ids.add(snapshot_id)
            snapshot_id = (
                snapshots_by_id[snapshot_id]["parent_id"]
                if snapshots_by_id[snapshot_id]["operation"] == "append"
                else None
            )

    idle_snapshot = snapshot(1000, None, "create", 0, "idle")
    runs_df = table(
        spark,
        "transform_runs",
        run("r", reads=[("t", "70"), ("t", "75"), ("t", "0200"), ("T", "450"), None]),
    )
    manifests_df = table(
        spark,
        "transform_manifests",
        manifest(1, [("t", "330")]),
        manifest(2, inputs=None),
    )
    expirable_df = find_expirable_snapshots(
        table(spark, "table_snapshots", idle_snapshot, *snapshots_by_id.values()),
        [runs_df, manifests_df],
        at(590),
    )
    assert [
        snapshot_id
        for (snapshot_id,) in collect_sorted_tuples(expirable_df, "snapshot_id")
    ] == sorted(snapshots_by_id.keys() - reachable_ids)
    assert 50 < len(reachable_ids) < 500
