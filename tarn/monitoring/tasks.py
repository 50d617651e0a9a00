"""Tables with one row per task, built from event logs or from repeated polls of live applications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.operators.keyed import latest_per_key
from tarn.sources.event_log import EventLog
from tarn.sources.event_types import EVENT_TYPES

# Maps each count column to the task status it counts.
STATUS_COUNTS = {
    "running": "RUNNING",
    "succeeded": "SUCCESS",
    "failed": "FAILED",
    "killed": "KILLED",
}
BYTE_METRICS = (
    "input_bytes",
    "output_bytes",
    "shuffle_read_bytes",
    "shuffle_write_bytes",
    "spill_bytes",
)
TASK_METRICS = ("duration_ms", "run_ms", "cpu_ns", "gc_ms", *BYTE_METRICS)
ALL_TASK_METRICS = (
    *TASK_METRICS,
    "memory_spill_bytes",
    "peak_memory_bytes",
    "remote_read_bytes",
    "local_read_bytes",
    "deserialize_ms",
    "fetch_wait_ms",
    "input_records",
    "output_records",
    "shuffle_read_records",
    "shuffle_write_records",
)

# End events take precedence over start events, and a later end event (e.g. a resubmission) overrides an earlier one.
TASK_EVENT_ORDER = ("has_ended", "line_no")

_PLACEMENT_COLUMNS = (
    "stage_id",
    "stage_attempt",
    "task_index",
    "task_attempt",
    "executor_id",
    "host",
    "speculative",
)
_ERROR_TEXT_COLUMNS = ("description", "message", "kill_reason", "loss_reason")
# Maps each derived column to its SQL expression and the event columns it depends on.
_DERIVED_COLUMNS = {
    "duration_ms": (
        "if(has_ended, finish_ms - launch_ms, NULL)",
        ("launch_ms", "finish_ms"),
    ),
    "shuffle_read_bytes": (
        "remote_read_bytes + local_read_bytes",
        ("remote_read_bytes", "local_read_bytes"),
    ),
    "end_reason": ("reason", ("reason",)),
    "error_text": (f"coalesce({', '.join(_ERROR_TEXT_COLUMNS)})", _ERROR_TEXT_COLUMNS),
}


def task_events(
    log: EventLog, columns: Sequence[str], ended_only: bool = False
) -> DataFrame:
    """Read task start and end events with the given columns, plus ``has_ended`` and a derived ``status``."""
    columns_by_event = {"TaskEnd": ["reason", *columns]}
    if not ended_only:
        columns_by_event["TaskStart"] = [
            name for name in columns if name in EVENT_TYPES["TaskStart"].fields
        ]
    return log.read(**columns_by_event).selectExpr(
        "log_id",
        "task_id",
        "line_no",
        "event_type = 'TaskEnd' AS has_ended",
        """CASE WHEN event_type = 'TaskStart' THEN 'RUNNING'
                WHEN reason = 'Success' THEN 'SUCCESS'
                WHEN reason = 'TaskKilled' THEN 'KILLED'
                ELSE 'FAILED' END AS status""",
        *columns,
    )


def logged_tasks(
    log: EventLog, columns: Sequence[str], ended_only: bool = False
) -> DataFrame:
    """Return one row per task with ``status`` and the given event columns. ``ended_only`` skips parsing start events."""
    tasks = latest_per_key(
        task_events(log, columns, ended_only), ["log_id", "task_id"], TASK_EVENT_ORDER
    )
    return tasks.drop(*TASK_EVENT_ORDER)


def select_task_columns(
    log: EventLog, columns: Sequence[str], ended_only: bool = False
) -> DataFrame:
    """Return one row per task with ``status``, :data:`TASK_EVENT_ORDER` and the given event or derived columns."""
    column_specs = {
        name: _DERIVED_COLUMNS.get(name, (name, (name,))) for name in columns
    }
    required_columns = dict.fromkeys(
        name for _, source_columns in column_specs.values() for name in source_columns
    )
    events = task_events(log, list(required_columns), ended_only)
    select_exprs = (f"{sql} AS {name}" for name, (sql, _) in column_specs.items())
    projected_events = events.selectExpr(
        "log_id", "task_id", *TASK_EVENT_ORDER, "status", *select_exprs
    )
    return latest_per_key(projected_events, ["log_id", "task_id"], TASK_EVENT_ORDER)


def task_table(log: EventLog, details: bool = False) -> DataFrame:
    """Return each task's status, timing and main metrics. Values that depend on a missing field are null, not 0.

    ``details`` adds locality, end reason, error details, memory usage, wait times and record counts.
    """
    return task_table_with_order_columns(log, details).drop(*TASK_EVENT_ORDER)


def task_table_with_order_columns(log: EventLog, details: bool) -> DataFrame:
    """Return :func:`task_table` with the ordering columns needed to merge results from different parts of a log."""
    outcome_columns = (
        ("locality", "end_reason", "error_class", "error_text", *ALL_TASK_METRICS)
        if details
        else TASK_METRICS
    )
    tasks = select_task_columns(
        log, [*_PLACEMENT_COLUMNS, "launch_ms", *outcome_columns]
    )
    return tasks.select(
        "log_id",
        "task_id",
        *_PLACEMENT_COLUMNS,
        "status",
        "launch_ms",
        *outcome_columns,
        *TASK_EVENT_ORDER,
    )


def polled_tasks(polls: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return the latest polled record for each task, with the metrics flattened into top-level columns.

    Pass the ``columns`` needed besides the task's ids, stage and status to avoid reading and shuffling the rest.
    """
    flattened = polls.select("*", "task_metrics.*").drop("task_metrics")
    if columns:
        flattened = flattened.select(
            "app_id",
            "task_id",
            "polled_at",
            "stage_id",
            "stage_attempt",
            "status",
            *columns,
        )
    return latest_per_key(flattened, ["app_id", "task_id"], ["polled_at"])


def status_counts() -> list[Column]:
    """Return aggregate expressions that count the tasks in each status."""
    return [
        F.count_if(F.col("status") == status).alias(name)
        for name, status in STATUS_COUNTS.items()
    ]


def slowest_task(*columns: str) -> Column:
    """Return a ``slowest`` aggregate with the ``task_id``, ``run_ms`` and given columns of the longest-running task.

    Ties are broken by lowest task id.
    """
    return F.min_by(
        F.struct("task_id", "run_ms", *columns), F.struct(-F.col("run_ms"), "task_id")
    ).alias("slowest")
