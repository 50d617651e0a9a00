"""Tests for loading event log directories, both synthetic and written by a real Spark application."""

from __future__ import annotations

import io
import subprocess
import sys

import pytest
import zstandard
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest, JobFailed
from tarn.monitoring.jobs import jobs
from tarn.monitoring.store import MonitoringStore
from tarn.sources import log_codecs, log_files
from tarn.sources.event_log import EventLog
from tarn.sources.log_files import read_log_lines
from tarn.streaming.log_tail import LogTail
from tarn.streaming.tasks import stage_progress, write_stage_progress
from tests.builders import (
    make_app_start,
    make_event,
    make_job_end,
    make_job_start,
    settings,
    make_task_event,
    collect_sorted_tuples,
    write_table,
)

SPARK_APP_SCRIPT = """
import contextlib, sys
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").appName("sample").config(map={
    "spark.ui.enabled": "false", "spark.sql.adaptive.enabled": "false", "spark.eventLog.enabled": "true",
    "spark.eventLog.dir": sys.argv[1], "spark.eventLog.logBlockUpdates.enabled": "true"}).getOrCreate()
numbers = spark.range(1000, numPartitions=8).cache()
numbers.count()
with contextlib.suppress(Exception):
    numbers.selectExpr("raise_error('on purpose')").collect()
spark.range(9).join(spark.read.schema("id bigint").parquet("small.parquet").hint("broadcast"), "id").collect()
spark.stop()
"""


def write_log(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    data = [f"{line}\n".encode() for line in lines]
    path.write_bytes(
        b"".join(map(zstandard.compress, data) if ".zstd" in path.name else data)
    )


def compress_with_spark(spark, codec, lines):
    jvm = spark.sparkContext._jvm
    buffer = jvm.java.io.ByteArrayOutputStream()
    compressor = jvm.org.apache.spark.io.CompressionCodec.createCodec(
        jvm.org.apache.spark.SparkConf(), codec
    )
    stream = compressor.compressedContinuousOutputStream(buffer)
    stream.write("".join(f"{line}\n" for line in lines).encode())
    stream.close()
    return buffer.toByteArray()


@pytest.fixture
def folder(tmp_path):
    # The truncated and blank lines are synthetic test data.
    logs = {
        "plain+1%": [
            make_app_start("plain", 0),
            make_event("ApplicationEnd"),
            '{"Event":"Cut',
            "",
            '{"Event": 5}',
        ],
        "eventlog_v2_rolled/appstatus_rolled.inprogress": [],
        "eventlog_v2_rolled/events_2_rolled.zstd": [
            make_job_start(0, 0, {}),
            make_job_end(0, 2),
            make_job_start(1, 0, {}),
        ],
        "eventlog_v2_rolled/events_10_rolled": [
            make_job_end(0, 10),
            '{ "Event": "other.Kind"}',
        ],
        "open.zstd.inprogress": [
            make_job_start(0, 0, {}),
            make_job_end(0, 1),
            make_job_end(0, 3),
        ],
    }
    for name, lines in logs.items():
        write_log(tmp_path / "logs" / name, lines)
    return tmp_path / "logs"


def test_loads_plain_compressed_rolling_and_in_progress_logs(warehouse, folder):
    store = MonitoringStore(warehouse)
    assert store.load(str(folder)) == 3
    assert collect_sorted_tuples(store.load_report()) == [
        ("open", "JobEnd", 2, 1, False),
        ("open", "JobStart", 1, 1, False),
        ("plain+1%", None, 3, 1, True),
        ("plain+1%", "ApplicationEnd", 1, 1, True),
        ("plain+1%", "ApplicationStart", 1, 1, True),
        ("rolled", "JobEnd", 2, 2, False),
        ("rolled", "JobStart", 2, 1, False),
        ("rolled", "other.Kind", 1, 1, False),
    ]
    durations = collect_sorted_tuples(
        store.table("jobs"), "log_id", "job_id", "duration_ms"
    )
    assert durations == [("open", 0, 3), ("rolled", 0, 10), ("rolled", 1, None)]
    quarantined = collect_sorted_tuples(store.table("unreadable_lines"))
    assert quarantined == [
        ("plain+1%", 1, line) for line in ("", '{"Event": 5}', '{"Event":"Cut')
    ]


@pytest.mark.parametrize("max_files", [0, 100])
def test_incremental_load_parses_only_changed_files_even_after_interrupt(
    warehouse, folder, monkeypatch, max_files
):
    def interrupt_commit(_):
        raise KeyboardInterrupt

    monkeypatch.setattr(log_files, "MAX_NAMED_FILES", max_files)
    store = MonitoringStore(warehouse)
    store.load(str(folder))
    assert store.load(str(folder)) == 0
    write_log(folder / "eventlog_v2_rolled/events_11_rolled", [make_job_end(1, 7)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse.log, "commit", interrupt_commit)
        store.load(str(folder))
    assert store.table("jobs").filter("status = 'running'").count() == 1
    assert (
        store.load(str(folder)) == 1
        and warehouse.snapshot("system.monitoring.events").row_count == 1
    )
    expected = [("open", 3), ("rolled", 7), ("rolled", 10)]
    assert (
        collect_sorted_tuples(store.table("jobs"), "log_id", "duration_ms") == expected
    )
    store.compact()
    assert (
        collect_sorted_tuples(
            warehouse.read("system.monitoring.jobs"), "log_id", "duration_ms"
        )
        == expected
    )


def test_incremental_load_upserts_changed_tasks_and_replaces_truncated_line(
    warehouse, tmp_path
):
    log_dir = tmp_path / "logs"
    store = MonitoringStore(warehouse)
    task_end = make_task_event(0, 0, "Success", 5)
    write_log(
        log_dir / "events_1_app", [make_task_event(task_id, 0) for task_id in range(3)]
    )
    write_log(log_dir / "events_2_app.zstd", [task_end[:20]])
    # Simulate a partial zstd frame that the application is still writing.
    (log_dir / "events_3_app.zstd").write_bytes(
        zstandard.compress(task_end.encode())[:15]
    )
    store.load(str(log_dir))
    assert store.table("unreadable_lines").count() == 1
    write_log(log_dir / "events_2_app.zstd", [task_end])
    store.load(str(log_dir))
    assert (
        warehouse.snapshot("system.monitoring.tasks").row_count == 1
        and store.table("unreadable_lines").isEmpty()
    )
    assert collect_sorted_tuples(store.table("tasks"), "task_id", "status") == [
        (0, "SUCCESS"),
        (1, "RUNNING"),
        (2, "RUNNING"),
    ]


def test_unsupported_codec_is_rejected(warehouse, folder):
    (folder / "old.lzf").write_bytes(b"ZV")
    with pytest.raises(InvalidRequest, match="old.lzf has an unsupported codec"):
        MonitoringStore(warehouse).load(str(folder))


def test_missing_directory_raises_job_failed(warehouse, tmp_path):
    with pytest.raises(JobFailed):
        MonitoringStore(warehouse).load(str(tmp_path / "missing"))


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    write_log(
        tmp_path / "long",
        [make_job_start(0, 0, {}), *(make_job_end(0, time) for time in range(500))],
    )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1k",
        },
    ):
        lines = read_log_lines(spark, [str(tmp_path)])
        assert lines.rdd.getNumPartitions() > 8
        assert collect_sorted_tuples(jobs(EventLog(lines)), "duration_ms") == [(499,)]


@pytest.mark.parametrize("codec", ["lz4", "snappy", "zstd"])
def test_codecs_round_trip_lines_and_stop_at_truncation(spark, monkeypatch, codec):
    def decode(content):
        return [
            line
            for batch in log_codecs.decode_lines(codec, io.BytesIO(content))
            for line in batch
        ]

    monkeypatch.setattr(log_codecs, "_BYTES_PER_BATCH", 50_000)
    lines = ["", "é\r\u2028" * 40_000, *(make_job_end(i, i) for i in range(5000)), ""]
    content = compress_with_spark(spark, codec, lines)
    assert decode(content) == lines and decode(
        compress_with_spark(spark, codec, ["x"])
    ) == ["x"]
    *complete_lines, _ = decode(content[: len(content) * 3 // 4])
    assert (
        2 < len(complete_lines) < 5000
        and complete_lines == lines[: len(complete_lines)]
        and decode(b"") == []
    )


def test_lz4_and_snappy_logs_are_loaded_and_streamed(spark, warehouse, tmp_path):
    log_dir = tmp_path / "logs"
    write_log(log_dir / "plain", [make_task_event(0, 0)])
    for name in ("a.lz4", "events_1_b.snappy", "open.lz4.inprogress"):
        lines = [
            make_task_event(0, 0, "Success", 5),
            make_task_event(0, 0, "Resubmitted"),
        ]
        (log_dir / name).write_bytes(
            compress_with_spark(spark, name.split(".")[1], lines)
        )
    store = MonitoringStore(warehouse)
    store.load(str(log_dir))
    statuses = dict(collect_sorted_tuples(store.table("tasks"), "log_id", "status"))
    assert statuses == {
        "a": "FAILED",
        "b": "FAILED",
        "open": "FAILED",
        "plain": "RUNNING",
    }
    LogTail(warehouse, "progress", str(log_dir), write_stage_progress).catch_up()
    assert collect_sorted_tuples(stage_progress(warehouse), "log_id", "failed") == [
        ("a", 1),
        ("b", 1),
        ("open", 1),
        ("plain", 0),
    ]


@pytest.mark.parametrize("name", ["long 100%.zstd", "long.zstd.inprogress"])
def test_large_compressed_log_is_streamed_and_parsed_in_parallel(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(log_files, "UNSPLIT_BYTES", 1000)
    write_log(
        tmp_path / name,
        [make_job_start(0, 0, {}), *(make_job_end(0, time) for time in range(500))],
    )
    max_length_conf = {"spark.sql.sources.binaryFile.maxLength": "1000"}
    with settings(
        spark,
        {"spark.sql.adaptive.coalescePartitions.enabled": "false", **max_length_conf},
    ):
        lines = read_log_lines(spark, [str(tmp_path)], file_count=1)
        partition_sizes = [
            size
            for (size,) in collect_sorted_tuples(
                lines.groupBy(F.spark_partition_id()).count(), "count"
            )
        ]
        assert sum(partition_sizes) == 501 and max(partition_sizes) < 100
        assert collect_sorted_tuples(jobs(EventLog(lines)), "duration_ms") == [(499,)]


def test_small_file_packing_keeps_large_files_in_separate_partitions(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for i in range(4 * cores):
        write_log(tmp_path / f"small-{i}", ["x"])
    for i in range(3):
        write_log(tmp_path / f"large-{i}", ["x" * log_files.SMALL_FILE_BYTES])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        lines = read_log_lines(spark, [str(tmp_path)], file_count=4 * cores + 3)
        assignments = {
            (log_id[:5], partition_id)
            for log_id, partition_id in collect_sorted_tuples(
                lines.select("log_id", F.spark_partition_id())
            )
        }
    assert sorted(size for size, _ in assignments) == ["large"] * 3 + ["small"] * cores


def test_decoder_and_arrow_batch_sizes_are_bounded(spark, tmp_path):
    content = zstandard.compress((b"x" * 999 + b"\n") * 20_000)
    batch_sizes = [
        len(lines) for lines in log_codecs.decode_lines("zstd", io.BytesIO(content))
    ]
    assert sum(batch_sizes) == 20_000 and max(batch_sizes) < 2000
    new_session = spark.newSession()
    read_log_lines(new_session, [str(tmp_path)])
    assert new_session.conf.get(
        "spark.sql.execution.arrow.maxBytesPerBatch", None
    ) == str(4 << 20)
