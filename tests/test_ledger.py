"""Tests for ledger ingestion, reports and audits."""

from __future__ import annotations

from datetime import datetime

import pytest

from tarn.errors import NotFound
from tarn.plans.ledger import ledger_load
from tarn.sources.run_feed import REJECTED_MESSAGES, parse_run_feed, valid_runs
from tarn.transforms import audits, history, ledger
from tests.builders import (
    at,
    make_message,
    run,
    snapshot,
    table,
    collect_sorted_tuples,
    write_table,
)


@pytest.fixture
def runs(spark):
    return lambda *records: table(spark, "transform_runs", *records)


def test_ingest_feed_upserts_valid_records_and_quarantines_invalid_messages(
    spark, warehouse, runs
):
    definition_fields = {
        "manifest": {"body": "SELECT 2", "output": {"mode": "create"}},
        "inputs": [{"table": "t"}],
    }
    # The malformed messages are synthetic.
    messages = [
        make_message(
            2,
            run_id="a",
            status="failed",
            row_count="many",
            completed_at="soon",
            extra={"kind": 1},
            **definition_fields,
        ),
        make_message(1, run_id="a", row_count=5),
        make_message(3, run_id="a", status="running"),
        make_message(4, submitted_at="2025-03-09T02:00:00+02:00"),
        make_message(5, text='{"run_id": "cut off", "transform": "dai'),
        make_message(6, text=None),
        make_message(7, output_table=""),
        make_message(8, kind=None),
        make_message(9, submitted_at="2025-03-09T00:00:00"),
    ]
    ledger.import_runs(warehouse, runs(run("a", row_count=1), run("b"), run("b")))
    for batch in (messages, messages[1:]):
        ledger.ingest_feed(warehouse, table(spark, "run_feed", *batch))

    ledger_df = ledger.LEDGER.read(warehouse)
    assert collect_sorted_tuples(
        ledger_df,
        "run_id",
        "message_id",
        "status",
        "row_count",
        "submitted_at",
        "completed_at",
    ) == [
        ("a", 2, "failed", None, datetime(2025, 3, 9), None),
        ("b", None, "succeeded", None, at(0), at(1)),
        ("r4", 4, "succeeded", None, datetime(2025, 3, 9), None),
    ]
    run_record = ledger.find_run(ledger_df, "a")
    assert (run_record.manifest.body, run_record.manifest.output_mode) == (
        "SELECT 2",
        "create",
    )
    assert run_record.remote_url == "sc://gateway.test"
    assert dict(
        collect_sorted_tuples(
            REJECTED_MESSAGES.read(warehouse), "message_id", "problem"
        )
    ) == {
        3: "bad_status",
        5: "not_a_json_object",
        6: "not_a_json_object",
        7: "missing_field",
        8: "bad_kind",
        9: "bad_submitted_at",
    }
    with pytest.raises(NotFound):
        ledger.find_run(ledger_df, "r5")


def test_string_fields_are_not_coerced_from_other_json_types(spark):
    # The messages with incorrect field types are synthetic.
    optional_fields = {
        "rerun_of": False,
        "error": {"code": 1},
        "output_snapshot_id": 7,
        "inputs": [{"table": 1}, "t"],
    }
    messages = [
        make_message(1, **optional_fields),
        make_message(2, run_id=[]),
        make_message(3, transform={}),
        make_message(4, output_table=1),
    ]
    parsed_df = parse_run_feed(
        table(
            spark,
            "run_feed",
            *messages,
            make_message(5, text=make_message(5)["payload"] + ',"x":2'),
        )
    )
    expected_problems = [
        None,
        "missing_field",
        "missing_field",
        "missing_field",
        "not_a_json_object",
    ]
    assert collect_sorted_tuples(parsed_df, "message_id", "problem") == list(
        enumerate(expected_problems, 1)
    )
    actual = collect_sorted_tuples(
        valid_runs(parsed_df), "rerun_of", "error_text", "output_snapshot_id", "inputs"
    )
    assert actual == [(None, None, None, [(None, None)] * 2)]


def test_ledger_load_preserves_existing_runs_and_adds_new_runs(
    spark, warehouse, runs, tmp_path
):
    ledger.import_runs(warehouse, runs(run("earlier")))
    write_table(tmp_path, "run_feed", [make_message(1, run_id="a")])
    for run_ids in (["a", "b"], ["a", "b", "c"]):
        write_table(tmp_path, "transform_runs", list(map(run, run_ids)))
        loaded = collect_sorted_tuples(
            ledger_load(spark, str(tmp_path), warehouse.root), "run_id", "origin"
        )
        assert loaded == [
            ("a", "feed"),
            *((run_id, "ledger") for run_id in [*run_ids[1:], "earlier"]),
        ]


def test_list_runs_sorts_newest_first_and_counts_total_before_limit(runs):
    duplicate_run = run("a", end=5)
    runs_df = runs(
        run("b", end=5),
        duplicate_run,
        duplicate_run,
        run("c", end=None),
        run("d", transform_name="other"),
    )
    assert collect_sorted_tuples(
        ledger.list_runs(runs_df, limit=2), "place", "run_id", "total"
    ) == [(1, "a", 4), (2, "b", 4)]
    assert collect_sorted_tuples(
        ledger.list_runs(runs_df, transform="daily"), "place", "run_id", "total"
    )[-1] == (3, "c", 3)
    assert collect_sorted_tuples(ledger.list_runs(runs_df, transform="Daily")) == []


def test_reverting_to_earlier_body_creates_new_revision(runs):
    runs_df = runs(
        run("a", 0, body=None),
        run("b", 0, body=None, status="failed"),
        run("c", 90, body=""),
        run("d", 95, body="ignored", rerun_of="a"),
        run("e", 5000, body=""),
        run("f", 5001, body=None),
    )
    assert collect_sorted_tuples(
        history.revisions(runs_df).drop("transform_name", "kind")
    ) == [
        (1, "a", at(0), at(90), 2, 1),
        (2, "c", at(90), at(5001), 2, 0),
        (3, "f", at(5001), None, 1, 0),
    ]


def test_concurrent_writers_require_strict_interval_overlap(runs):
    runs_df = runs(
        run("long", 0, 50_000),
        run("twin", 0, 10),
        run("touching", 10, 20),
        run("instant", 15, 15),
        run("backwards", 30, -5),
        run("unfinished", 1, None),
        run("elsewhere", 1, 2, output_table="other"),
    )
    expected_pairs = [
        ("long", "instant"),
        ("long", "touching"),
        ("long", "twin"),
        ("touching", "instant"),
    ]
    assert (
        collect_sorted_tuples(
            history.concurrent_writers(runs_df), "first_run_id", "second_run_id"
        )
        == expected_pairs
    )


def test_rerun_chains_handle_missing_roots_and_cycles(runs):
    failed_fields = {"status": "failed"}
    runs_df = runs(
        run("a", **failed_fields),
        run("b", rerun_of="a", **failed_fields),
        run("c", rerun_of="b"),
        run("orphan", rerun_of="lost", **failed_fields),
        run("x", rerun_of="y"),
        run("y", rerun_of="x"),
    )
    assert collect_sorted_tuples(history.rerun_chains(runs_df)) == [
        ("a", "a", 0, False, 3, True),
        ("b", "a", 1, False, 3, True),
        ("c", "a", 2, False, 3, True),
        ("orphan", "orphan", 0, True, 1, False),
        ("x", None, None, None, None, None),
        ("y", None, None, None, None, None),
    ]


def test_snapshot_pin_audits_handle_tied_commit_timestamps(spark, runs):
    commit_minutes = {1: 0, 2: 0, 4: 70, 3: 70, 5: 500}
    commits = [
        snapshot(snapshot_id, None, "append", minute)
        for snapshot_id, minute in commit_minutes.items()
    ]
    snapshots_df = table(spark, "table_snapshots", *commits)
    runs_df = runs(
        run(
            "r",
            70,
            reads=[
                ("t", "1"),
                ("t", "1"),
                ("t", "3"),
                ("t", "5"),
                ("t", ""),
                ("new", None),
                None,
            ],
        )
    )
    assert collect_sorted_tuples(audits.stale_pins(runs_df, snapshots_df)) == [
        ("r", 1, "t", 2, at(70), False)
    ]
    unpinned = collect_sorted_tuples(audits.unpinned_reads(runs_df, snapshots_df))
    assert unpinned == [("r", "new", "daily", None, 0), ("r", "t", "daily", 4, 1)]


def test_rerun_outputs_are_compared_as_multisets(spark, runs):
    labels = {1: ["a", "a", None], 2: [None, "a", "a"], 3: ["a", "b"], 4: ["z"]}
    output_records = [
        {"snapshot_id": snapshot_id, "label": label}
        for snapshot_id in labels
        for label in labels[snapshot_id]
    ]
    output_df = table(spark, "output_rows", *output_records)
    runs_df = runs(
        run("first", output_snapshot_id="1", inputs=None),
        run("same", rerun_of="first", output_snapshot_id="2"),
        run("other", rerun_of="first", output_snapshot_id="3", reads=[("t", None)]),
        run("apart", rerun_of="other", output_snapshot_id="4", reads=[("t", None)]),
        run("no rows", rerun_of="first", output_snapshot_id="02"),
    )
    assert collect_sorted_tuples(audits.verify_reruns(runs_df, output_df)) == [
        ("apart", "other", 2, 1, False, True, False),
        ("other", "first", 2, 1, False, False, True),
        ("same", "first", 0, 0, True, True, True),
    ]
