"""Diagnostics for task failures and delays, and per-stage metric distributions across tasks and executors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.values import total
from tarn.monitoring.jobs import STAGE_ATTEMPT_KEYS
from tarn.monitoring.tasks import ALL_TASK_METRICS, select_task_columns
from tarn.operators.keyed import join_lookup
from tarn.operators.quantiles import exact_quantiles
from tarn.session import materialize
from tarn.sources.event_log import EventLog

SUMMARY_QUANTILES = (0, 0.25, 0.5, 0.75, 1)


def started_stages(log: EventLog) -> DataFrame:
    """Return every submitted or completed stage attempt with its ``status`` and ``submitted_ms``."""
    return log.by_id(
        StageSubmitted=["submitted_ms"],
        StageCompleted=["submitted_ms", "failure_reason"],
    ).selectExpr(
        *STAGE_ATTEMPT_KEYS,
        """CASE WHEN StageCompleted IS NULL THEN 'active'
                WHEN StageCompleted.failure_reason IS NULL THEN 'complete'
                ELSE 'failed' END AS status""",
        "if(StageCompleted IS NULL, StageSubmitted.submitted_ms, StageCompleted.submitted_ms) AS submitted_ms",
    )


def task_diagnostics(log: EventLog) -> DataFrame:
    """Return every task with its error, locality, memory spill and timing breakdown.

    ``wait_ms`` is the time from stage attempt submission to task launch. ``overhead_ms`` is the task's duration minus
    its run time. For a task that ended unsuccessfully, ``recovered`` indicates whether another task with the same
    stage attempt and index succeeded.
    """
    detail_columns = [
        "locality",
        "end_reason",
        "error_class",
        "error_text",
        "memory_spill_bytes",
    ]
    task_keys = [*STAGE_ATTEMPT_KEYS, "task_index"]
    tasks = materialize(
        select_task_columns(
            log, [*task_keys[1:], *detail_columns, "launch_ms", "finish_ms", "run_ms"]
        )
    )
    successful_tasks = (
        tasks.filter("status = 'SUCCESS'")
        .select(*task_keys)
        .distinct()
        .withColumn("is_done", F.lit(True))
    )
    stages = started_stages(log).drop("status")
    return join_lookup(
        join_lookup(tasks, successful_tasks, task_keys, "left"),
        stages,
        STAGE_ATTEMPT_KEYS,
        "left",
    ).selectExpr(
        "log_id",
        "task_id",
        "stage_id",
        "stage_attempt",
        *detail_columns,
        "launch_ms - submitted_ms AS wait_ms",
        "finish_ms - launch_ms - run_ms AS overhead_ms",
        "if(end_reason <> 'Success', is_done IS NOT NULL, NULL) AS recovered",
    )


def with_metric_quantiles(
    stages: DataFrame,
    tasks: DataFrame,
    quantiles: Sequence[float] = SUMMARY_QUANTILES,
    task_metrics: Sequence[str] = ALL_TASK_METRICS,
    executor_metrics: Sequence[str] = ALL_TASK_METRICS,
) -> DataFrame:
    """Add an array of exact quantiles per metric to each stage attempt, or null if the metric has no values.

    ``task_<metric>`` is computed over successful tasks. ``executor_tasks`` and ``executor_<metric>`` are computed over
    per-executor totals of all finished tasks, treating nulls as 0.
    """
    read_metrics = ["remote_read_bytes", "local_read_bytes"]
    columns = dict.fromkeys(
        [
            *STAGE_ATTEMPT_KEYS,
            "status",
            "executor_id",
            *read_metrics,
            *task_metrics,
            *executor_metrics,
        ]
    )
    finished_tasks = materialize(
        tasks.filter("status <> 'RUNNING'")
        .dropna(subset=STAGE_ATTEMPT_KEYS)
        .select(*columns)
    )
    sums = {
        name: sum(map(total, read_metrics if name == "shuffle_read_bytes" else [name]))
        for name in executor_metrics
    }
    by_executor = finished_tasks.dropna(subset=["executor_id"]).groupBy(
        *STAGE_ATTEMPT_KEYS, "executor_id"
    )
    executor_totals = by_executor.agg(
        F.count("*").alias("tasks"),
        *(column.alias(name) for name, column in sums.items()),
    )

    for scope, df, metrics in (
        ("task", finished_tasks.filter("status = 'SUCCESS'"), task_metrics),
        ("executor", executor_totals, ["tasks", *executor_metrics]),
    ):
        quantile_columns = (
            F.when(F.col(name)[0].isNotNull(), F.col(name)).alias(f"{scope}_{name}")
            for name in metrics
        )
        summaries = exact_quantiles(df, STAGE_ATTEMPT_KEYS, metrics, quantiles).select(
            *STAGE_ATTEMPT_KEYS, *quantile_columns
        )
        stages = stages.join(summaries, STAGE_ATTEMPT_KEYS, "left")
    return stages
