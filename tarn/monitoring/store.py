"""Typed monitoring tables, loaded incrementally from a folder of event logs so that the JSON is parsed only once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.errors import require_one_of, typed_errors
from tarn.functions.times import timestamp_literal
from tarn.monitoring import applications, executors, jobs, sql_plans, tasks
from tarn.operators.keyed import join_lookup
from tarn.session import run_concurrently, scratch_scope
from tarn.sources.event_log import EventLog, ParsedEventLog, parse_all_events
from tarn.sources.keyed_table import KeyedTable, keep_latest, build_key_pushdown_filter
from tarn.sources.log_files import LOG_FILE_KEYS, ChangedFiles, find_changed_log_files
from tarn.sources.snapshot_log import Version
from tarn.sources.tables import create_dataframe
from tarn.sources.warehouse import Transaction, Warehouse

MONITORING_TABLES: Mapping[str, Callable[[EventLog], DataFrame]] = {
    "applications": applications.attempts,
    "jobs": jobs.jobs,
    "stages": jobs.stage_attempts,
    "tasks": partial(tasks.task_table, details=True),
    "executors": executors.executors,
    "storage_blocks": executors.held_blocks,
    "environment": applications.environment,
    "sql_executions": sql_plans.sql_executions,
    "sql_metrics": sql_plans.node_metrics,
    "processes": applications.processes,
}


def _unreadable_lines(log: EventLog) -> DataFrame:
    return log.rows.filter("NOT is_task AND event_type IS NULL").select(
        *LOG_FILE_KEYS, "line"
    )


def _line_counts(log: EventLog) -> DataFrame:
    return log.rows.groupBy("log_id", "event_type").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("file_no").alias("file_count"),
    )


_REPORTS = {
    **MONITORING_TABLES,
    "unreadable_lines": _unreadable_lines,
    "line_counts": _line_counts,
}
_PER_LOG_REPORTS = [name for name in _REPORTS if name != "tasks"]


@dataclass(frozen=True)
class MonitoringStore:
    """The monitoring tables of a warehouse, plus ``unreadable_lines`` and ``line_counts``.

    Logs are parsed at file granularity. Parsed events are stored in the ``events`` table, and tasks, which make up most
    of a log, are upserted. The smaller tables are recomputed from the stored events for each changed log. Rows are
    tagged with the ``load`` that wrote them, and the ``files`` table tracks the current load of each file, so the rows
    of a file that has grown can be superseded with append-only writes.
    """

    warehouse: Warehouse
    namespace: str = "system.monitoring"

    def load(self, folder: str) -> int:
        """Ingest the files in ``folder`` that are new or have grown, and return the number of affected logs.

        All tables are updated in one atomic commit, so an interrupted load is safe to retry. If two loads run
        concurrently, one fails. Data from files that have since been deleted from the folder is retained.
        """
        spark = self.warehouse.spark
        action = f"loading event logs from {folder}"
        with typed_errors(action), scratch_scope(
            spark
        ), self.warehouse.transaction() as transaction:
            self.warehouse.log.prefetch(map(self._name, ["files", "events", *_REPORTS]))
            changed = find_changed_log_files(spark, folder, self._files(transaction))
            return 0 if changed is None else self._replace(transaction, changed)

    def table(self, name: str) -> DataFrame:
        """Read the current rows of a stored table."""
        require_one_of("table", name, _REPORTS)
        if name == "tasks":
            return self._tasks.read(self.warehouse).drop(*tasks.TASK_EVENT_ORDER)
        latest_loads = (
            self.warehouse.read(self._name("files"))
            .groupBy("log_id")
            .agg(F.max("load").alias("load"))
        )
        return (
            self.warehouse.read(self._name(name))
            .join(latest_loads, ["log_id", "load"], "semi")
            .drop("load")
        )

    def load_report(self) -> DataFrame:
        """Return line and file counts per log and event type (null if unreadable), with each log's completion flag."""
        completion = self.table("applications").select("log_id", "completed")
        return join_lookup(self.table("line_counts"), completion, ["log_id"])

    def compact(self) -> None:
        """Rewrite the tables without the rows of superseded loads, so that reads stop scanning them."""
        with self.warehouse.transaction() as transaction:
            # Rewrite the files table too, so that a concurrent load causes a commit conflict.
            files = transaction.read(self._name("files"))
            transaction.write(self._name("files"), files, "overwrite")
            latest_loads = files.groupBy("log_id").agg(F.max("load").alias("load"))
            for name, current_keys in {
                **dict.fromkeys(_PER_LOG_REPORTS, latest_loads),
                "events": files.drop("length"),
            }.items():
                df = transaction.read(self._name(name))
                current_rows = df.join(
                    current_keys, current_keys.columns, "semi"
                ).select(*df.columns)
                transaction.write(
                    self._name(name),
                    _cluster_for_data_skipping(current_rows),
                    "overwrite",
                )

    def _replace(self, transaction: Transaction, changed: ChangedFiles) -> int:
        # Use the previous commit's timestamp as the load id, so ids increase monotonically regardless of clock skew.
        previous = transaction.head(self._name("files"))
        load_id = timestamp_literal(
            previous.snapshot.committed_at if previous else datetime(1970, 1, 1)
        )
        unchanged_files = self._files(transaction).join(
            changed.files, LOG_FILE_KEYS, "anti"
        )
        existing_events = previous and self._stored_events(
            transaction, unchanged_files.join(changed.files, "log_id", "semi")
        )

        parsed_events = _cluster_for_data_skipping(
            parse_all_events(changed.lines)
        ).withColumn("load", load_id)
        new_events = self.warehouse.rows(
            Version((transaction.write(self._name("events"), parsed_events),))
        )
        affected_logs = ParsedEventLog(
            new_events.unionByName(existing_events) if previous else new_events
        )

        def write_report(name: str) -> None:
            transaction.write(
                self._name(name),
                _cluster_for_data_skipping(_REPORTS[name](affected_logs)).withColumn(
                    "load", load_id
                ),
            )

        def upsert_tasks() -> None:
            task_updates = tasks.task_table_with_order_columns(
                ParsedEventLog(new_events), details=True
            )
            self._tasks.upsert(
                transaction, _cluster_for_data_skipping(task_updates), merged=True
            )

        def update_files_table() -> int:
            files = changed.files.withColumn("load", load_id).unionByName(
                unchanged_files
            )
            transaction.write(self._name("files"), files, "overwrite")
            return changed.files.select("log_id").distinct().count()

        writes = [
            update_files_table,
            upsert_tasks,
            *(partial(write_report, name) for name in _PER_LOG_REPORTS),
        ]
        return run_concurrently(self.warehouse.spark, writes)[0]

    def _stored_events(self, transaction: Transaction, files: DataFrame) -> DataFrame:
        events = transaction.read(self._name("events")).filter(
            build_key_pushdown_filter(files, ["log_id"])[0]
        )
        return events.join(files, [*LOG_FILE_KEYS, "load"], "semi")

    def _files(self, transaction: Transaction) -> DataFrame:
        if transaction.head(self._name("files")) is None:
            return create_dataframe(
                self.warehouse.spark,
                [],
                "log_id string, file_no int, length bigint, load timestamp_ntz",
            )
        return transaction.read(self._name("files"))

    @property
    def _tasks(self) -> KeyedTable:
        return KeyedTable(
            self._name("tasks"),
            ("log_id", "task_id"),
            keep_latest(*tasks.TASK_EVENT_ORDER),
        )

    def _name(self, table: str) -> str:
        return f"{self.namespace}.{table}"


def _cluster_for_data_skipping(df: DataFrame) -> DataFrame:
    """Sort within partitions so queries for one application or non-task events can skip data using Parquet statistics."""
    return df.sortWithinPartitions(
        *(name for name in ("is_task", "log_id") if name in df.columns)
    )
