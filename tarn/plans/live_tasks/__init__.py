"""Reports over task lists polled from running applications, using the latest polled record for each task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.monitoring import stages
from tarn.monitoring.tasks import TASK_METRICS, polled_tasks
from tarn.sources.tables import read_table


def stage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute task counts and metric totals per stage attempt."""
    return stages.stage_totals(
        _tasks(
            spark,
            data_dir,
            "task_index",
            "executor_id",
            "launch_time",
            *stages.SUMMED_METRICS,
        )
    )


def stage_task_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of each stage attempt's tasks, five per page, by descending run time."""
    tasks = _tasks(spark, data_dir, "executor_id", "run_ms", "duration_ms")
    pages = stages.task_pages(tasks, offset=5, length=5, sort_by="-runtime")
    return pages.select(
        *stages.ATTEMPT_KEYS,
        "place",
        "task_id",
        "status",
        "executor_id",
        "run_ms",
        "duration_ms",
    )


def stage_task_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles of each task metric per stage attempt."""
    quantiles = stages.task_quantiles(
        _tasks(spark, data_dir, *TASK_METRICS), [0.05, 0.5, 0.95]
    )
    return quantiles.selectExpr(
        *stages.ATTEMPT_KEYS, "int(round(quantile * 100)) AS pct", *TASK_METRICS
    )


def stage_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stage attempts with a straggler task and report whether data skew explains it."""
    return stages.skewed_stages(
        _tasks(spark, data_dir, "host", "run_ms", "input_bytes", "shuffle_read_bytes")
    )


def host_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hosts by task failure rate and run time."""
    return stages.host_health(_tasks(spark, data_dir, "host", "run_ms"))


def task_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate run time quantiles per application, per day and cluster-wide."""
    return stages.approx_run_time_quantiles(
        _tasks(spark, data_dir, "launch_time", "run_ms")
    )


def _tasks(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return polled_tasks(read_table(spark, data_dir, "task_polls"), columns)
