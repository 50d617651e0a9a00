"""Tests for declared steps, full output rebuilds and recovery of missing runs."""

from __future__ import annotations

import pytest
from tarn.transforms.recovery import find_missing_runs, write_recovered_runs
from tests.builders import (
    at,
    frame,
    make_listener_event,
    make_message,
    run,
    snapshot,
    table,
    collect_sorted_tuples,
)

ROW_SCHEMA = "row_id bigint, label string, val double"


def test_recovers_missing_runs_from_snapshots_events_and_graph(spark, warehouse):
    def make_run_node(run_id, props):
        return {"node_id": f"spark:TransformRun:{run_id}", "props": props}

    commits = [
        snapshot(snapshot_id, None, "create", 1, run_id=run_id)
        for snapshot_id, run_id in enumerate(["a", "a", "kept", ""])
    ]
    events = [
        make_listener_event(
            1, "x", "FAIL", 5, run_id="a", job_name="z", input_tables=["u", None, "t"]
        ),
        make_listener_event(
            2, "x", "START", 3, run_id="a", job_name="y", input_tables=["t"]
        ),
        make_listener_event(3, "y", "ABORT", 1, run_id="r2"),
        make_listener_event(4, "z", "START", 1, run_id="r1"),
    ]
    entities = [
        make_run_node("b", '{"status": "old"}'),
        make_run_node("b", '{"status": "new"}'),
        make_run_node("c", '{"status": 1}'),
    ]
    missing_runs = find_missing_runs(
        table(spark, "transform_runs", run("kept")),
        table(spark, "run_feed", make_message(1), make_message(2, kind="scala")),
        table(spark, "table_snapshots", *commits),
        table(spark, "lineage_events", *events),
        table(spark, "graph_changesets", {"changeset_id": 1, "entities": entities}),
    )
    write_recovered_runs(warehouse, missing_runs)
    assert collect_sorted_tuples(write_recovered_runs(warehouse, missing_runs)) == [
        ("a", True, True, False, "t", "1", "y", at(3), ["t", "u"], "succeeded"),
        ("b", False, False, True, None, None, None, None, [], "new"),
        ("c", False, False, True, None, None, None, None, [], "unknown"),
        ("r2", False, True, False, None, None, None, at(1), [], "failed"),
    ]
