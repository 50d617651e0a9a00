"""Test data builders, with defaults for the fields that a test does not specify."""

from __future__ import annotations

import contextlib
import json
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarn.sources import schemas
from tarn.sources.event_log import EventLog
from tarn.sources.tables import create_dataframe

START = datetime(2025, 3, 9)


def at(minutes: float | None) -> datetime | None:
    return None if minutes is None else START + timedelta(minutes=minutes)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def frame(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return create_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, *records: Mapping) -> DataFrame:
    return create_dataframe(spark, records, schemas.PLATFORM_TABLE_SCHEMAS[name])


def write_table(
    data_dir: Path, name: str, records: Sequence[Mapping], schema: str | None = None
) -> None:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema or schemas.PLATFORM_TABLE_SCHEMAS[name])
    )
    pq.write_table(
        pa.Table.from_pylist(list(records), arrow_schema), data_dir / f"{name}.parquet"
    )


def get_physical_plan(df: DataFrame, run: bool = False) -> str:
    """Return the physical plan. If ``run`` is true, execute the query first and return only the final AQE plan."""
    if run:
        df.collect()
    return df._jdf.queryExecution().simpleString().split("== Initial Plan ==")[0]


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def make_inputs(*pins: tuple | None) -> list[dict | None]:
    return [pin and {"table_name": pin[0], "as_of_version": pin[1]} for pin in pins]


def run(
    run_id: str,
    start: float = 0,
    end: float | None = 1,
    reads: Sequence = (),
    **columns,
) -> dict:
    return {
        "run_id": run_id,
        "transform_name": "daily",
        "kind": "sql",
        "body": "SELECT 1",
        "status": "succeeded",
        "inputs": make_inputs(*reads),
        "output_table": "out",
        "submitted_at": at(start),
        "completed_at": at(end),
        "remote_url": "sc://gateway.test:15002",
        **columns,
    }


def snapshot(
    snapshot_id: int,
    parent: int | None,
    operation: str,
    minute: float,
    table_name: str = "t",
    **columns,
) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "table_name": table_name,
        "parent_id": parent,
        "operation": operation,
        "committed_at": at(minute),
        **columns,
    }


def schema_json(*columns: tuple) -> str:
    return json.dumps(
        [dict(zip(("name", "type", "nullable"), (*column, True))) for column in columns]
    )


def manifest(manifest_id: int, reads: Sequence = (), **columns) -> dict:
    defaults = {
        "transform_name": "daily",
        "kind": "sql",
        "body": "SELECT 1 AS one",
        "output_table": "lake.out",
    }
    queue_fields = {"manifest_id": manifest_id, "queued_at": at(manifest_id)}
    return {
        **queue_fields,
        **defaults,
        "inputs": make_inputs(*reads),
        "output_mode": None,
        **columns,
    }


def make_message(
    message_id: int, text: str | None = "", arrived: float = 0, **overrides
) -> dict:
    """Build a feed message whose payload is ``text`` if given, or else a valid record with ``overrides`` applied."""
    record = {
        "run_id": f"r{message_id}",
        "transform": "daily",
        "kind": "sql",
        "status": "succeeded",
        "output_table": "out",
        "submitted_at": "2025-03-09T00:00:00Z",
        **overrides,
    }
    payload = json.dumps(record) if text == "" else text
    return {
        "message_id": message_id,
        "arrived_at": at(arrived),
        "remote_url": "sc://gateway.test",
        "payload": payload,
    }


def make_listener_event(
    event_id: int, activity: str, event_type: str | None, minute: float, **columns
) -> dict:
    timestamps = {"event_time": at(minute), "arrived_at": at(event_id)}
    return {
        "event_id": event_id,
        "activity_id": activity,
        "event_type": event_type,
        **timestamps,
        **columns,
    }


def make_task_poll(
    task_id: int,
    run_ms: int | None,
    minute: float = 1,
    metrics: Mapping | None = None,
    **columns,
) -> dict:
    return {
        "app_id": "app",
        "task_id": task_id,
        "polled_at": at(minute),
        "stage_id": 0,
        "stage_attempt": 0,
        "task_index": task_id,
        "task_attempt": 0,
        "status": "SUCCESS",
        "executor_id": "1",
        "host": "h1",
        "launch_time": START,
        "task_metrics": (
            None if run_ms is None else {"run_ms": run_ms, **(metrics or {})}
        ),
        **columns,
    }


def make_event(name: str, fields: Mapping | None = None) -> str:
    return json.dumps(
        {"Event": f"SparkListener{name}", **(fields or {})}, separators=(",", ":")
    )


def make_app_start(
    app_id: str | None,
    time_ms: int | None,
    name: str | None = "nightly",
    attempt: str | None = None,
) -> str:
    return make_event(
        "ApplicationStart",
        {
            "App ID": app_id,
            "App Name": name,
            "Timestamp": time_ms,
            "App Attempt ID": attempt,
        },
    )


def make_job_start(
    job_id: int, time_ms: int | None, stages: Mapping, properties: Mapping | None = None
) -> str:
    """Build a JobStart event. ``stages`` maps each stage ID to its parent stage IDs."""
    stage_infos = [
        {
            "Stage ID": stage_id,
            "Stage Name": f"stage {stage_id} of job {job_id}",
            "Number of Tasks": 2,
            "Parent IDs": parent_ids,
        }
        for stage_id, parent_ids in stages.items()
    ]
    stage_fields = {"Stage IDs": list(stages), "Stage Infos": stage_infos}
    return make_event(
        "JobStart",
        {
            "Job ID": job_id,
            "Submission Time": time_ms,
            **stage_fields,
            "Properties": properties,
        },
    )


def make_job_end(
    job_id: int,
    time_ms: int | None,
    result: str | None = "JobSucceeded",
    message: str | None = None,
) -> str:
    job_result = {"Result": result, "Exception": {"Message": message}}
    return make_event(
        "JobEnd",
        {"Job ID": job_id, "Completion Time": time_ms, "Job Result": job_result},
    )


def stage(
    stage_id: int,
    attempt: int,
    start: int | None,
    end: int | None = None,
    info: Mapping | None = None,
) -> str:
    """Build a StageSubmitted event, or a StageCompleted event if ``end`` is given."""
    ids = {"Stage ID": stage_id, "Stage Attempt ID": attempt}
    stage_info = {
        **ids,
        "Submission Time": start,
        "Completion Time": end,
        **(info or {}),
    }
    return make_event(
        "StageSubmitted" if end is None else "StageCompleted",
        {"Stage Info": stage_info},
    )


def make_task_event(
    task_id: int,
    stage_id: int | None,
    reason: str | None = None,
    run_ms: int | None = None,
    executor: str = "1",
    error_class: str | None = None,
    attempt: int = 0,
) -> str:
    """Build a TaskStart event, or a TaskEnd event if ``reason`` is given. The launch time is ``100 + task_id``."""
    launch_time = 100 + task_id
    executor_fields = {"Executor ID": executor, "Host": f"h{executor}"}
    task_info = {
        "Task ID": task_id,
        **executor_fields,
        "Launch Time": launch_time,
        "Finish Time": 0,
    }
    fields = {"Stage ID": stage_id, "Stage Attempt ID": attempt, "Task Info": task_info}
    if reason is None:
        return make_event("TaskStart", fields)
    task_info["Finish Time"] = launch_time + (run_ms or 1)
    metrics = {} if run_ms is None else {"Task Metrics": {"Executor Run Time": run_ms}}
    return make_event(
        "TaskEnd",
        {
            **fields,
            "Task End Reason": {"Reason": reason, "Class Name": error_class},
            **metrics,
        },
    )


def make_log_rows(**logs: Sequence[str]) -> list[dict]:
    return [
        {
            "log_id": log_id,
            "file_no": 1 + line_no // 8,
            "line_no": line_no,
            "line": line,
        }
        for log_id, lines in logs.items()
        for line_no, line in enumerate(lines)
    ]


def event_log(spark: SparkSession, **logs: Sequence[str]) -> EventLog:
    """Build an event log with its rows reversed, because results must not depend on row order."""
    return EventLog(table(spark, "event_log", *reversed(make_log_rows(**logs))))
