"""Streaming tests. Each query stops after every input batch and crashes once between commit and checkpoint."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from tarn.lineage.graph import EDGES, LineageGraph
from tarn.sources import schemas
from tarn.sources.run_feed import REJECTED_MESSAGES
from tarn.sources.warehouse import Warehouse
from tarn.streaming.activities import activities, write_activities
from tarn.streaming.feed_health import FEED_HEALTH, write_feed_health
from tarn.streaming.runs import OUTCOME_COUNTS, write_lineage, write_outcome_counts
from tarn.streaming.sink import start_stream
from tarn.streaming.tasks import (
    TASK_STATES,
    stage_progress,
    write_stage_progress,
    write_task_states,
)
from tests.builders import (
    at,
    make_event,
    make_listener_event,
    make_log_rows,
    make_message,
    make_task_poll,
    make_task_event,
    collect_sorted_tuples,
    write_table,
)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def stream_batches(table_name, writer, *batches):
        schema = schemas.PLATFORM_TABLE_SCHEMAS[table_name]

        def run_stream(batch_writer):
            stream = spark.readStream.schema(schema).parquet(str(input_dir))
            reopened_warehouse = Warehouse(spark, warehouse.root)
            start_stream(
                stream, batch_writer, reopened_warehouse, str(tmp_path / "progress")
            ).awaitTermination()

        def crash_after_commit(transaction, batch_df):
            writer(transaction, batch_df)
            transaction.commit()
            raise RuntimeError("stopped before the checkpoint")

        for batch_index, records in enumerate(batches):
            write_table(input_dir, f"delivery-{batch_index}", records, schema)
            if batch_index == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped before the checkpoint"
                ):
                    run_stream(crash_after_commit)
            run_stream(writer)

    return stream_batches


def test_lineage_keeps_corrections_and_quarantines_invalid_messages(warehouse, deliver):
    correction = make_message(3, run_id="r1", status="failed", output_snapshot_id="2")
    deliver(
        "run_feed",
        write_lineage,
        [correction],
        [make_message(1, output_snapshot_id="1"), make_message(2, text="ping")],
    )
    graph = LineageGraph(warehouse)
    versions = collect_sorted_tuples(
        graph.edges().filter("relationship = 'producedVersion'"), "target_id"
    )
    assert (
        versions == [("spark:DatasetVersion:out.1",), ("spark:DatasetVersion:out.2",)]
        and graph.edges().count() == 5
    )
    assert (
        '"status":"failed"'
        in graph.nodes().filter("node_type = 'TransformRun'").first().props
    )
    assert collect_sorted_tuples(
        REJECTED_MESSAGES.read(warehouse), "message_id", "payload"
    ) == [(2, "ping")]


def test_outcome_counts_deduplicate_runs_and_drop_late_messages(warehouse, deliver):
    day = 24 * 60
    first_batch = [
        make_message(1),
        make_message(2, submitted_at="2025-03-09T03:59:59+01:00"),
        make_message(3, arrived=10 * day),
    ]
    on_time = make_message(5, arrived=day)
    late = make_message(6, arrived=day + 0.001)
    second_batch = [
        make_message(4, run_id="r1"),
        on_time,
        late,
        make_message(7, status="failed"),
    ]
    deliver("run_feed", write_outcome_counts, first_batch, second_batch)
    counts = collect_sorted_tuples(
        OUTCOME_COUNTS.read(warehouse).drop("transform_name")
    )
    assert counts == [
        (at(0), "failed", 1),
        (at(0), "succeeded", 2),
        (at(120), "succeeded", 1),
    ]


@pytest.mark.parametrize(
    ("writer", "stored", "rows"),
    [(write_lineage, EDGES, 3), (write_outcome_counts, OUTCOME_COUNTS, 1)],
)
def test_excludes_records_with_trailing_data_or_wrong_field_types(
    warehouse, deliver, writer, stored, rows
):
    # The malformed messages are synthetic test data.
    malformed_messages = [
        make_message(2, text=make_message(2)["payload"] + suffix)
        for suffix in (',"x":2', ',"whole":true} junk')
    ]
    deliver(
        "run_feed",
        writer,
        [
            make_message(1, status="failed"),
            *malformed_messages,
            make_message(3, run_id=[]),
            make_message(4, transform={}),
        ],
    )
    assert stored.read(warehouse).count() == rows


def test_activities_correlate_out_of_order_events(warehouse, deliver):
    end_event = make_listener_event(
        3, "a", "FAIL", 9, input_tables=["b", None, "a"], output_tables=["z"]
    )
    second_batch = [
        make_listener_event(1, "a", "START", 2),
        make_listener_event(2, "a", "COMPLETE", 9, input_tables=["a", "c"]),
        end_event,
    ]
    deliver(
        "lineage_events",
        write_activities,
        [end_event, end_event, make_listener_event(4, "open", None, 1)],
        second_batch,
    )
    assert collect_sorted_tuples(activities(warehouse)) == [
        ("a", at(2), at(9), "FAIL", 3, ["a", "b", "c"], ["z"]),
        ("open", None, None, "OPEN", 1, [], []),
    ]


def test_late_poll_does_not_overwrite_newer_state(warehouse, deliver):
    running = {"status": "RUNNING"}
    first_batch = [make_task_poll(0, None, 5), make_task_poll(1, 1, 1, **running)]
    second_batch = [make_task_poll(0, 7, 2, **running), make_task_poll(1, 9, 3)]
    deliver("task_polls", write_task_states, first_batch, second_batch)
    states = collect_sorted_tuples(
        TASK_STATES.read(warehouse),
        "task_id",
        "status",
        "run_ms",
        "polled_at",
        "first_polled_at",
    )
    assert states == [
        (0, "SUCCESS", None, at(5), at(2)),
        (1, "SUCCESS", 9, at(3), at(1)),
    ]


def test_progress_reflects_task_status_and_stage_changes(warehouse, deliver):
    lines = [
        make_task_event(0, 0),
        make_task_event(0, 0, "Success", 5),
        make_task_event(1, 0, "Success", 7),
        make_task_event(2, 9),
        make_task_event(3, None),
    ]
    lines += [
        make_task_event(1, 0, "Resubmitted"),
        make_task_event(2, 0, "TaskKilled", 1),
        make_event("ApplicationEnd"),
    ]
    rows = make_log_rows(a=lines)
    deliver("event_log", write_stage_progress, rows[1:5], rows[5:], rows[:3])
    assert collect_sorted_tuples(stage_progress(warehouse)) == [
        ("a", None, 0, 1, 0, 0, 0, 0, True),
        ("a", 0, 0, 0, 1, 1, 1, 6, True),
    ]


def test_feed_health_deduplicates_messages_regardless_of_arrival_order(
    warehouse, deliver
):
    day = 24 * 60
    first_batch = [
        make_message(1, arrived=1),
        make_message(2, text=None, arrived=59.99),
        make_message(3, arrived=day),
    ]
    second_batch = [
        make_message(4, arrived=day + 1),
        make_message(5, kind="scala", arrived=day + 2),
        first_batch[2],
    ]
    deliver(
        "run_feed",
        write_feed_health,
        first_batch,
        second_batch,
        [make_message(0, arrived=2), *first_batch],
    )
    assert collect_sorted_tuples(FEED_HEALTH.read(warehouse)) == [
        (at(0), "gateway.test", 3, 1, 0, 120.0),
        (at(day), "gateway.test", 3, 1, 1, (day + 1) * 60.0),
    ]
