"""Reports over the Spark event logs of all applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.monitoring import applications as apps
from tarn.monitoring import diagnostics, executors, jobs, stages, tasks, triage
from tarn.operators.reads import DEFAULT_LIMIT, BoundedResult
from tarn.sources.event_log import read_event_log
from tarn.sources.tables import read_table


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """List logged application attempts with their timing and Spark version."""
    return apps.with_attempt_counts(apps.attempts(read_event_log(spark, data_dir)))


def applications_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently completed applications within fixed start and end date ranges in spring 2025."""
    completed = apps.list_applications(
        apps.attempts(read_event_log(spark, data_dir)),
        status="completed",
        min_date="2025-03-05",
        max_date="2025-04-20",
        min_end_date="2025-03-08",
        max_end_date="2025-04-25",
    )
    return BoundedResult(completed, DEFAULT_LIMIT).numbered()


def app_environment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's effective runtime, Spark, Hadoop and system properties."""
    return apps.environment(read_event_log(spark, data_dir))


def environment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Spark configuration changes between consecutive runs of a recurring application."""
    return apps.environment_drift(read_event_log(spark, data_dir))


def app_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each application's auxiliary processes and their addresses."""
    return apps.processes(read_event_log(spark, data_dir))


def app_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List jobs with their status, stages, timing and SQL execution."""
    return jobs.jobs(read_event_log(spark, data_dir))


def job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each job's stage attempts and tasks by status, including pending and skipped stages."""
    event_log = read_event_log(spark, data_dir)
    stage_tasks = tasks.logged_tasks(event_log, ["stage_id", "stage_attempt"])
    return jobs.job_progress(*jobs.jobs_and_stage_attempts(event_log), stage_tasks)


def stage_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stage attempts with their status, including skipped and pending stages."""
    return jobs.stage_attempts(read_event_log(spark, data_dir))


def logged_stage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, task counts and metric totals of each logged stage attempt."""
    event_log = read_event_log(spark, data_dir)
    return jobs.with_task_totals(
        jobs.stage_attempts(event_log).select(*jobs.STAGE_ATTEMPT_KEYS, "status"),
        tasks.task_table(event_log),
    )


def stage_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute task and executor metric quantiles for each started stage attempt."""
    event_log = read_event_log(spark, data_dir)
    task_metrics = ["run_ms", "gc_ms", "memory_spill_bytes"]
    executor_metrics = ["run_ms", "input_bytes", "shuffle_read_bytes"]
    base_columns = [
        "stage_id",
        "stage_attempt",
        "executor_id",
        "remote_read_bytes",
        "local_read_bytes",
    ]
    ended_tasks = tasks.select_task_columns(
        event_log, [*base_columns, *task_metrics, *executor_metrics], ended_only=True
    )
    started_stages = diagnostics.started_stages(event_log).drop("submitted_ms")
    return diagnostics.with_metric_quantiles(
        started_stages,
        ended_tasks,
        task_metrics=task_metrics,
        executor_metrics=executor_metrics,
    )


def stage_executor_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute task counts and metric totals per logged stage attempt and executor."""
    return jobs.task_totals(
        tasks.task_table(read_event_log(spark, data_dir)), "executor_id"
    )


def logged_task_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five exact quantiles of each task metric per logged stage attempt."""
    return stages.task_quantiles(
        tasks.task_table(read_event_log(spark, data_dir)), keys=jobs.STAGE_ATTEMPT_KEYS
    )


def runaway_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs still running in incomplete applications, with their age and progress."""
    return jobs.runaway_jobs(read_event_log(spark, data_dir))


def run_resource_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute jobs and task metrics to the transform runs that triggered them."""
    return jobs.resource_usage_by_run(
        read_event_log(spark, data_dir), read_table(spark, data_dir, "transform_runs")
    )


def app_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per task, with status, timing and metrics."""
    return tasks.task_table(read_event_log(spark, data_dir)).drop("cpu_ns")


def task_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each task failed or was delayed, and whether another attempt succeeded."""
    return diagnostics.task_diagnostics(read_event_log(spark, data_dir))


def check_executors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report health and task totals for all active and dead executors."""
    return executors.executors(read_event_log(spark, data_dir))


def lost_executors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List removed executors with their removal reason, failed tasks and lost time."""
    return executors.lost_executors(read_event_log(spark, data_dir))


def core_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core time each application allocated, used and wasted on failed or killed tasks."""
    return executors.core_utilization(read_event_log(spark, data_dir))


def rdd_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cache usage per dataset and executor at the end of each application's log."""
    return executors.cached_datasets(
        executors.held_blocks(read_event_log(spark, data_dir))
    )


def triage_slow_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each application's slowest job, stage and task, with the likely cause."""
    return triage.slow_jobs(read_event_log(spark, data_dir))


def triage_failed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List failed jobs with the failed stage and its most common task failure cause."""
    return triage.failed_jobs(read_event_log(spark, data_dir))


def job_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the critical path through each job's stage DAG."""
    return triage.critical_paths(read_event_log(spark, data_dir))
