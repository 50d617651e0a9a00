"""Query application history through an interface modeled on Spark's monitoring API, without running a server."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.errors import NotFound, require_non_negative, require_one_of
from tarn.monitoring import diagnostics
from tarn.monitoring.applications import list_applications
from tarn.monitoring.executors import cached_datasets
from tarn.monitoring.jobs import (
    JOB_STATUSES,
    STAGE_ATTEMPT_KEYS,
    STAGE_STATUSES,
    job_progress,
    task_totals,
    with_task_totals,
)
from tarn.monitoring.stages import (
    DEFAULT_PAGE_SIZE,
    DEFAULT_QUANTILES,
    task_pages,
    task_quantiles,
)
from tarn.monitoring.store import MONITORING_TABLES, MonitoringStore
from tarn.operators.reads import require_rows
from tarn.sources.event_log import EventLog

# Opens a monitoring table by name for one log id, or for all logs if the id is None.
TableOpener = Callable[[str, str | None], DataFrame]


@dataclass(frozen=True)
class History:
    """Query API for all logged applications. Lookups raise :class:`NotFound` for unknown ids; listings may be empty."""

    open_table: TableOpener

    @classmethod
    def of_log(cls, log: EventLog) -> History:
        """Create a history backed by raw event logs, parsing only the log being queried."""
        return cls(
            lambda name, log_id: MONITORING_TABLES[name](
                log if log_id is None else log.single(log_id)
            )
        )

    @classmethod
    def of_store(cls, store: MonitoringStore) -> History:
        """Create a history backed by loaded tables, which is cheaper for repeated queries."""
        return cls(
            lambda name, log_id: _filter_by_values(store.table(name), log_id=log_id)
        )

    def applications(self, **filters: Any) -> DataFrame:
        """List applications filtered by ``status``, date bounds and ``limit``; see :func:`list_applications`."""
        return list_applications(self.open_table("applications", None), **filters)

    def attempts(self, app_id: str) -> DataFrame:
        """List all attempts of an application with their timing and Spark version."""
        return _lookup_or_raise(
            self.open_table("applications", None), "application", app_id=app_id
        )

    def application(self, app_id: str, attempt_id: str | None = None) -> Application:
        """Return an application attempt, defaulting to the latest."""
        attempts = _filter_by_values(
            self.open_table("applications", None), app_id=app_id, attempt_id=attempt_id
        )
        latest_attempt = attempts.orderBy(F.desc("start_ms"), F.desc("log_id")).first()
        if latest_attempt is None:
            raise NotFound(
                f"unknown application {app_id!r}"
                + (f" with attempt {attempt_id!r}" if attempt_id else "")
            )
        return Application(
            self.open_table, latest_attempt.log_id, latest_attempt.spark_version
        )

    def executors(
        self, app_id: str | None = None, active_only: bool = False
    ) -> DataFrame:
        """List executors for one or all applications, including dead executors unless ``active_only`` is set."""
        log_id = None if app_id is None else self.application(app_id).log_id
        return _filter_by_values(
            self.open_table("executors", log_id), is_active=active_only or None
        )


@dataclass(frozen=True)
class Application:
    """Query API for a single application attempt."""

    open_table: TableOpener
    log_id: str
    spark_version: str | None

    def jobs(self, status: str | None = None) -> DataFrame:
        """List jobs, optionally filtered by status."""
        return _filter_by_status(self._table("jobs"), status, JOB_STATUSES)

    def job(self, job_id: int) -> DataFrame:
        """Look up a job by id."""
        return _lookup_or_raise(self.jobs(), "job", job_id=job_id)

    def job_progress(self, job_id: int | None = None) -> DataFrame:
        """Count stage attempts and tasks by status for one or all jobs."""
        return job_progress(
            self.jobs() if job_id is None else self.job(job_id),
            self.stages(),
            self._table("tasks"),
        )

    def stages(
        self,
        status: str | None = None,
        details: bool = False,
        with_summaries: bool = False,
        quantiles: Sequence[float] = diagnostics.SUMMARY_QUANTILES,
    ) -> DataFrame:
        """List stage attempts, optionally filtered by status. ``details`` adds task counts and metric totals.

        ``with_summaries`` adds the ``quantiles`` of every metric across each attempt's tasks and executors.
        """
        stages = _filter_by_status(self._table("stages"), status, STAGE_STATUSES)
        if details:
            stages = with_task_totals(stages, self._table("tasks"))
        return (
            diagnostics.with_metric_quantiles(stages, self._table("tasks"), quantiles)
            if with_summaries
            else stages
        )

    def stage(
        self,
        stage_id: int,
        attempt: int | None = None,
        details: bool = False,
        with_summaries: bool = False,
    ) -> DataFrame:
        """Return all attempts of a stage, or only the given attempt."""
        return _lookup_or_raise(
            self.stages(None, details, with_summaries),
            "stage",
            stage_id=stage_id,
            stage_attempt=attempt,
        )

    def stage_executors(self, stage_id: int, attempt: int | None = None) -> DataFrame:
        """Aggregate a stage's task metrics by attempt and executor."""
        return task_totals(self._tasks(stage_id, attempt), "executor_id")

    def task_summary(
        self,
        stage_id: int | None = None,
        attempt: int | None = None,
        quantiles: Sequence[float] = DEFAULT_QUANTILES,
    ) -> DataFrame:
        """Compute exact task metric quantiles per stage attempt, optionally filtered by stage and attempt."""
        return task_quantiles(
            self._tasks(stage_id, attempt), quantiles, STAGE_ATTEMPT_KEYS
        )

    def tasks(
        self,
        stage_id: int,
        attempt: int,
        offset: int = 0,
        length: int = DEFAULT_PAGE_SIZE,
        sort_by: str = "id",
        status: str | None = None,
    ) -> DataFrame:
        """Return a page of tasks for a stage attempt; see :func:`task_pages`."""
        tasks = self._tasks(stage_id, attempt)
        return task_pages(
            tasks, offset, length, sort_by, status, STAGE_ATTEMPT_KEYS
        ).orderBy("place")

    def executors(self, active_only: bool = False) -> DataFrame:
        """List executors, including dead executors unless ``active_only`` is set."""
        return _filter_by_values(
            self._table("executors"), is_active=active_only or None
        )

    def cached_datasets(self) -> DataFrame:
        """Return cache usage by dataset and executor."""
        return cached_datasets(self._table("storage_blocks"))

    def cached_dataset(self, rdd_id: int) -> DataFrame:
        """Return one dataset's cache usage by executor."""
        return _lookup_or_raise(self.cached_datasets(), "cached dataset", rdd_id=rdd_id)

    def environment(self) -> DataFrame:
        """Return the application's effective settings."""
        return self._table("environment")

    def processes(self) -> DataFrame:
        """List the application's auxiliary processes."""
        return self._table("processes")

    def sql_executions(
        self, offset: int = 0, length: int = DEFAULT_PAGE_SIZE, plan_text: bool = True
    ) -> DataFrame:
        """Return a page of SQL executions ordered by id. Set ``plan_text=False`` to omit the lengthy query plans."""
        require_non_negative(offset=offset, length=length)
        return (
            self._executions(plan_text)
            .orderBy("execution_id")
            .offset(offset)
            .limit(length)
        )

    def sql_execution(self, execution_id: int, plan_text: bool = True) -> DataFrame:
        """Look up a SQL execution by id."""
        return _lookup_or_raise(
            self._executions(plan_text), "SQL execution", execution_id=execution_id
        )

    def sql_metrics(self, execution_id: int) -> DataFrame:
        """Return the operators in an execution's final plan, with their metrics."""
        return _lookup_or_raise(
            self._table("sql_metrics"), "SQL execution plan", execution_id=execution_id
        )

    def _executions(self, plan_text: bool) -> DataFrame:
        return (
            self._table("sql_executions")
            if plan_text
            else self._table("sql_executions").drop("plan_text")
        )

    def _tasks(self, stage_id: int | None, attempt: int | None) -> DataFrame:
        if stage_id is not None:
            self.stage(stage_id, attempt)
        return _filter_by_values(
            self._table("tasks"), stage_id=stage_id, stage_attempt=attempt
        )

    def _table(self, name: str) -> DataFrame:
        return self.open_table(name, self.log_id)


def _filter_by_values(rows: DataFrame, **filters: object) -> DataFrame:
    """Filter rows by column equality, ignoring filters whose value is ``None``."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.filter(F.col(name) == value)
    return rows


def _lookup_or_raise(rows: DataFrame, entity: str, **ids: object) -> DataFrame:
    formatted_ids = ", ".join(
        f"{name}={value!r}" for name, value in ids.items() if value is not None
    )
    return require_rows(_filter_by_values(rows, **ids), f"{entity} ({formatted_ids})")


def _filter_by_status(
    rows: DataFrame, status: str | None, allowed_statuses: Collection[str]
) -> DataFrame:
    if status is not None:
        require_one_of("status", status, allowed_statuses)
    return _filter_by_values(rows, status=status)
