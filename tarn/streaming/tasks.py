"""Live task state and stage progress, built from task polls and streaming event logs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.monitoring.jobs import STAGE_ATTEMPT_KEYS
from tarn.monitoring.tasks import STATUS_COUNTS, TASK_EVENT_ORDER, task_events
from tarn.operators.keyed import join_lookup
from tarn.session import cached, run_concurrently
from tarn.sources.event_log import EventLog
from tarn.sources.keyed_table import KeyedTable, add_up, keep_latest
from tarn.sources.warehouse import Transaction, Warehouse

_POLLED_STATE_COLUMNS = (
    "stage_id",
    "stage_attempt",
    "status",
    "executor_id",
    "duration_ms",
    "run_ms",
    "polled_at",
)


def _merge_polls(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    merged = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*_POLLED_STATE_COLUMNS), "polled_at").alias("latest"),
        F.min("first_polled_at").alias("first_polled_at"),
    )
    return merged.select(*keys, "latest.*", "first_polled_at")


TASK_STATES = KeyedTable("system.live.task_states", ("app_id", "task_id"), _merge_polls)

_LOGGED_TASKS = KeyedTable(
    "system.live.logged_tasks", ("log_id", "task_id"), keep_latest("state")
)
_PROGRESS = KeyedTable("system.live.stage_progress", tuple(STAGE_ATTEMPT_KEYS), add_up)
_FINISHED_LOGS = KeyedTable("system.live.finished_logs", ("log_id",))


def write_task_states(transaction: Transaction, polls: DataFrame) -> None:
    """Upsert polls into :data:`TASK_STATES`. An older poll that arrives late never overwrites a newer one."""
    flattened = polls.withColumn("run_ms", F.col("task_metrics.run_ms"))
    TASK_STATES.upsert(
        transaction,
        flattened.selectExpr(
            *TASK_STATES.keys, *_POLLED_STATE_COLUMNS, "polled_at AS first_polled_at"
        ),
    )


def write_stage_progress(transaction: Transaction, lines: DataFrame) -> None:
    """Incrementally update stage attempt progress from event log lines, which may be late or duplicated.

    When a task's state advances, its old status count is decremented and its new one is incremented. Other tasks are
    ignored, so a batch only writes deltas for the affected stages and never recomputes a whole stage.
    """
    log = EventLog(lines)
    mark_finished = partial(
        _FINISHED_LOGS.upsert, transaction, log.read(ApplicationEnd=[]).select("log_id")
    )
    run_concurrently(
        lines.sparkSession,
        [partial(_update_task_progress, transaction, log), mark_finished],
    )


def stage_progress(warehouse: Warehouse) -> DataFrame:
    """Return each stage attempt's task counts by status, cumulative run time, and whether its log has ended."""
    progress = _PROGRESS.read(warehouse).filter(f"{' + '.join(STATUS_COUNTS)} > 0")
    finished_logs = _FINISHED_LOGS.read(warehouse).withColumn(
        "log_finished", F.lit(True)
    )
    return join_lookup(progress, finished_logs, ["log_id"], "left").fillna(
        {"log_finished": False}
    )


def _update_task_progress(transaction: Transaction, log: EventLog) -> None:
    detail_columns = ["stage_id", "stage_attempt", "run_ms"]
    state = F.struct(*TASK_EVENT_ORDER, "status", *detail_columns).alias("state")
    keys = list(_LOGGED_TASKS.keys)
    with cached(task_events(log, detail_columns).select(*keys, state)) as events:
        incoming = _LOGGED_TASKS.merge(events, keys)
        existing = _LOGGED_TASKS.nearby(transaction, events).selectExpr(
            *keys, "state AS previous"
        )
        changes = (
            incoming.join(existing, keys, "left")
            .groupBy(*keys, "state")
            .agg(F.max("previous").alias("previous"))
        )
        upserted = _LOGGED_TASKS.upsert_returning(
            transaction, changes.filter("previous IS NULL OR state > previous")
        )

    changelog = upserted.selectExpr(
        "log_id", "stack(2, 1, state, -1, previous) AS (sign, state)"
    ).dropna(subset=["state"])
    deltas = changelog.select("log_id", "sign", "state.*").selectExpr(
        *STAGE_ATTEMPT_KEYS,
        *(
            f"if(status = '{status}', sign, 0) AS {name}"
            for name, status in STATUS_COUNTS.items()
        ),
        "sign * coalesce(run_ms, 0) AS run_ms",
    )
    _PROGRESS.upsert(transaction, deltas)
