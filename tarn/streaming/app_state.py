"""Track the current state of every job, executor and SQL execution from live event logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.keyed import join_lookup
from tarn.operators.reads import require_rows
from tarn.sources.event_log import EventLog
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.warehouse import Transaction, Warehouse

# Event type -> (entity type, ID expression, timestamp column, final status expression for end events).
_EVENTS = {
    "JobStart": ("job", "job_id", "submitted_ms", None),
    "JobEnd": (
        "job",
        "job_id",
        "completed_ms",
        "CASE result WHEN 'JobSucceeded' THEN 'succeeded' WHEN 'JobFailed' THEN 'failed' ELSE 'unknown' END",
    ),
    "ExecutorAdded": ("executor", "executor_id", "added_ms", None),
    "BlockManagerAdded": ("executor", "executor_id", "added_ms", None),
    "ExecutorRemoved": ("executor", "executor_id", "removed_ms", "'removed'"),
    "SQLExecutionStart": ("sql", "execution_id", "start_ms", None),
    "SQLExecutionEnd": (
        "sql",
        "execution_id",
        "end_ms",
        "if(message <> '', 'failed', 'completed')",
    ),
    "ApplicationEnd": ("application", "''", "end_ms", "'completed'"),
}
_OUTCOME_COLUMNS = {"JobEnd": ["result"], "SQLExecutionEnd": ["message"]}


def _merge_app_states(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.max("start").alias("start"), F.max("end").alias("end")
    )


_STATES = KeyedTable(
    "system.live.app_states", ("log_id", "entity", "entity_id"), _merge_app_states
)


def write_app_states(transaction: Transaction, lines: DataFrame) -> None:
    """Upsert the start and end events from event log lines into the state table. Lines may be late or duplicated.

    Each entity keeps its latest start and end, so a batch needs one pass over its lines and reads no stored state.
    """
    columns_by_event = {
        name: [time_col, *_OUTCOME_COLUMNS.get(name, ())]
        for name, (_, _, time_col, _) in _EVENTS.items()
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN struct('{entity}' AS entity, string({id_expr}) AS entity_id, {time_col} AS time_ms,"
        f" string({status_expr or 'NULL'}) AS status)"
        for name, (entity, id_expr, time_col, status_expr) in _EVENTS.items()
    )
    events = (
        EventLog(lines)
        .read(**columns_by_event)
        .withColumn("change", F.expr(f"CASE event_type {when_clauses} END"))
    )
    states = events.select("log_id", "line_no", "event_type", "change.*").selectExpr(
        *_STATES.keys,
        # BlockManagerAdded is only a fallback start event; ExecutorAdded takes precedence once it arrives.
        "if(status IS NULL, struct(event_type <> 'BlockManagerAdded' AS is_proper, line_no, time_ms), NULL) AS start",
        "if(status IS NULL, NULL, struct(line_no, time_ms, status)) AS end",
    )
    _STATES.upsert(transaction, states)


def app_states(warehouse: Warehouse, log_id: str | None = None) -> DataFrame:
    """Return the status and times of every started job, executor and SQL execution, optionally filtered by ``log_id``.

    Event logs are not reread. A ``log_id`` with no stored state is an error.
    """
    states = _STATES.read(warehouse)
    if log_id is not None:
        states = require_rows(
            states.filter(F.col("log_id") == log_id), f"log {log_id!r}"
        )
    finished_logs = states.filter("entity = 'application'").selectExpr(
        "log_id", "true AS log_finished"
    )
    return join_lookup(
        states.filter("start IS NOT NULL"), finished_logs, ["log_id"], "left"
    ).selectExpr(
        *_STATES.keys,
        "coalesce(end.status, if(entity = 'executor', 'active', 'running')) AS status",
        "start.time_ms AS start_ms",
        "end.time_ms AS end_ms",
        "log_finished IS NOT NULL AS log_finished",
    )
