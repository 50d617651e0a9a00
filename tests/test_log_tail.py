"""Tests for tailing event logs that are still being written."""

from __future__ import annotations

import os
import time

import pytest
import zstandard

from tarn.errors import NotFound
from tarn.sources import log_files
from tarn.sources.warehouse import Warehouse
from tarn.streaming.app_state import app_states, write_app_states
from tarn.streaming.log_tail import LogTail
from tarn.streaming.tasks import stage_progress, write_stage_progress
from tests.builders import (
    make_event,
    frame,
    make_job_end,
    make_job_start,
    make_task_event,
    collect_sorted_tuples,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "logs" / "eventlog_v2_app").mkdir(parents=True)
    return tmp_path / "logs"


@pytest.fixture
def tail(spark, warehouse, folder):
    """Return a factory that builds a LogTail from persisted state only, simulating a restart."""
    return lambda writer, **options: LogTail(
        Warehouse(spark, warehouse.root), "test", str(folder), writer, **options
    )


def append(path, text):
    with path.open("ab") as file:
        file.write(
            zstandard.compress(text.encode()) if ".zstd" in path.name else text.encode()
        )


def test_tracks_progress_across_rolling_log_files(warehouse, folder, tail):
    append(
        folder / "eventlog_v2_app/events_2_app",
        "\n".join(
            [make_task_event(0, 0, "Success", 1), make_task_event(0, 0, "Resubmitted")]
        ),
    )
    append(
        folder / "eventlog_v2_app/events_1_app",
        "\n".join([make_task_event(1, 0), make_task_event(0, 0, "Success", 5)]),
    )
    assert [tail(write_stage_progress, max_files=1).advance() for _ in range(3)] == [
        1,
        1,
        0,
    ]
    assert collect_sorted_tuples(stage_progress(warehouse)) == [
        ("app", 0, 0, 1, 0, 1, 0, 0, False)
    ]


@pytest.mark.parametrize(
    "name", ["eventlog_v2_app/events_1_app.zstd", "app.inprogress"]
)
def test_appended_lines_are_processed_exactly_once(warehouse, folder, tail, name):
    def crash_before_commit(transaction, lines):
        write_stage_progress(transaction, lines)
        raise KeyboardInterrupt

    log_path = folder / name
    task_end = make_task_event(1, 0, "Success", 7)
    append(
        log_path,
        "\n".join(
            [make_task_event(0, 0, "Success", 5), make_task_event(1, 0), task_end[:30]]
        ),
    )
    assert tail(write_stage_progress).catch_up() == 1
    assert collect_sorted_tuples(stage_progress(warehouse)) == [
        ("app", 0, 0, 1, 1, 0, 0, 5, False)
    ]

    append(
        log_path,
        "\n".join(
            [
                task_end[30:],
                make_task_event(0, 0, "Resubmitted"),
                make_task_event(2, 0),
                make_event("ApplicationEnd"),
            ]
        ),
    )
    log_path.rename(log_path.with_name(log_path.name.removesuffix(".inprogress")))
    with pytest.raises(KeyboardInterrupt):
        tail(crash_before_commit).catch_up()
    assert [tail(write_stage_progress).catch_up() for _ in range(2)] == [1, 0]
    assert collect_sorted_tuples(stage_progress(warehouse)) == [
        ("app", 0, 0, 1, 1, 1, 0, 7, True)
    ]


def test_app_states_are_independent_of_arrival_order(warehouse, folder, tail):
    def make_block_manager_added(executor_id, time_ms):
        return make_event(
            "BlockManagerAdded",
            {"Block Manager ID": {"Executor ID": executor_id}, "Timestamp": time_ms},
        )

    end_events = [
        make_job_end(0, 8),
        make_job_end(0, 9, "JobFailed"),
        make_job_end(7, 9),
        make_block_manager_added("1", 4),
        make_event("ApplicationEnd"),
    ]
    end_events += [
        make_event("ExecutorRemoved", {"Executor ID": "1"}),
        make_event("SQLExecutionEnd", {"executionId": 0, "time": 6}),
    ]
    start_events = [
        make_job_start(0, 1, {}),
        make_job_start(1, None, {}),
        make_job_end(0, 2),
        make_block_manager_added("2", 1),
    ]
    start_events += [make_event("ExecutorAdded", {"Executor ID": "1", "Timestamp": 3})]
    start_events += [make_event("SQLExecutionStart", {"executionId": 0, "time": 5})]
    for file_no, lines in ((2, end_events), (1, start_events)):
        append(folder / f"eventlog_v2_app/events_{file_no}_app", "\n".join(lines))
        tail(write_app_states).catch_up()
    assert collect_sorted_tuples(app_states(warehouse, "app").drop("log_id")) == [
        ("executor", "1", "removed", 3, None, True),
        ("executor", "2", "active", 1, None, True),
        ("job", "0", "failed", 1, 9, True),
        ("job", "1", "running", None, None, True),
        ("sql", "0", "completed", 5, 6, True),
    ]
    with pytest.raises(NotFound):
        app_states(warehouse, "other")


def test_started_tail_polls_for_new_logs(warehouse, folder, tail):
    query = tail(write_app_states).start("1 second")
    try:
        append(folder / "app.inprogress", make_job_start(0, 1, {}) + "\n")
        deadline = time.monotonic() + 120
        while (
            query.isActive
            and len(query.recentProgress) < 2
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    finally:
        query.stop()
    assert collect_sorted_tuples(app_states(warehouse), "entity", "status") == [
        ("job", "running")
    ]


def test_reads_many_changed_files_without_explicit_paths_and_skips_unchanged(
    spark, folder, monkeypatch
):
    # Write synthetic bytes that no decoder accepts, so reading this file would fail.
    (folder / "old.zstd").write_bytes(b"not zstd")
    os.utime(folder / "old.zstd", (1000, 1000))
    for i in range(40):
        append(folder / f"new-{i}{'.zstd' * (i % 2)}", str(i))
    append(folder / "recent", "read")
    processed_files = frame(
        spark,
        "log_id string, file_no int, length bigint",
        [("old", 1, 8), ("recent", 1, 4)],
    )
    monkeypatch.setattr(log_files, "read_log_lines", None)
    lines = log_files.find_changed_log_files(spark, str(folder), processed_files).lines
    assert sorted(collect_sorted_tuples(lines, "log_id", "line")) == sorted(
        (f"new-{i}", str(i)) for i in range(40)
    )


def test_large_backlog_is_processed_in_one_batch(folder, tail):
    for i in range(10_001):
        (folder / f"app-{i}").write_text("\n")
    batches = []
    assert tail(lambda _, lines: batches.append(lines)).catch_up() == 10_001
    assert len(batches) == 1
