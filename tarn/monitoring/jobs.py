"""Job and stage attempt tables, with statuses that match Spark's built-in monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.values import total, whole_number
from tarn.monitoring.tasks import (
    STATUS_COUNTS,
    TASK_METRICS,
    logged_tasks,
    status_counts,
)
from tarn.operators.keyed import join_lookup, union_all
from tarn.sources.event_log import EventLog
from tarn.transforms.ledger import deduplicate_runs

JOB_STATUSES = ("running", "succeeded", "failed", "unknown")
STAGE_STATUSES = ("active", "complete", "pending", "failed", "skipped")

JOB_KEYS = ["log_id", "job_id"]
STAGE_KEYS = ["log_id", "stage_id"]
STAGE_ATTEMPT_KEYS = [*STAGE_KEYS, "stage_attempt"]

_JOB_EVENTS = {
    "JobStart": [
        "submitted_ms",
        "stage_ids",
        "execution_text",
        "job_group",
        "job_tags",
    ],
    "JobEnd": ["completed_ms", "result"],
}
_STAGE_DETAILS = [
    "stage_name",
    "num_tasks",
    "submitted_ms",
    "completed_ms",
    "failure_reason",
]
_STAGE_EVENTS = {"StageSubmitted": _STAGE_DETAILS, "StageCompleted": _STAGE_DETAILS}


def explode_stage_ids() -> Column:
    """Explode a job's ``stage_ids`` into one row per distinct, non-null ``stage_id``."""
    return F.explode(F.array_distinct(F.array_compact("stage_ids"))).alias("stage_id")


def jobs(log: EventLog) -> DataFrame:
    """Return one row per started job. A job with no end event is ``running``, even in a completed log."""
    return _build_jobs(log.by_id(**_JOB_EVENTS))


def stage_attempts(log: EventLog) -> DataFrame:
    """Return all stage attempts, plus a placeholder attempt 0 for each stage that a job references but that never ran.

    A placeholder is ``pending`` while any job that references its stage is still running, and ``skipped`` afterwards.
    """
    return _build_stage_attempts(
        *log.last(JobStart=["stage_ids", "stage_infos"], JobEnd=[], **_STAGE_EVENTS)
    )


def jobs_and_stage_attempts(log: EventLog) -> tuple[DataFrame, DataFrame]:
    """Compute :func:`jobs` and :func:`stage_attempts` in a single scan of the log."""
    job_event_columns = _JOB_EVENTS | {
        "JobStart": [*_JOB_EVENTS["JobStart"], "stage_infos"]
    }
    events = log.last(**job_event_columns, **_STAGE_EVENTS)
    starts, ends = (
        df.select(*JOB_KEYS, F.struct(*_JOB_EVENTS[name]).alias(name))
        for name, df in zip(job_event_columns, events)
    )
    return _build_jobs(starts.join(ends, JOB_KEYS, "left")), _build_stage_attempts(
        *events
    )


def task_totals(tasks: DataFrame, *columns: str) -> DataFrame:
    """Count tasks by status and sum their metrics, grouped by stage attempt and ``columns``."""
    return tasks.groupBy(*STAGE_ATTEMPT_KEYS, *columns).agg(
        *status_counts(), *(total(name).alias(name) for name in TASK_METRICS)
    )


def with_task_totals(stages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Join :func:`task_totals` to each stage attempt, filling in zeros for attempts with no tasks."""
    return stages.join(task_totals(tasks), STAGE_ATTEMPT_KEYS, "left").fillna(
        0, [*STATUS_COUNTS, *TASK_METRICS]
    )


def job_progress(jobs: DataFrame, stages: DataFrame, tasks: DataFrame) -> DataFrame:
    """Count each job's stage attempts and tasks by status.

    Attempts submitted before the job started or after it ended ran for another job and are excluded. A stage with
    no remaining attempts counts as pending while the job runs, and as skipped afterwards.
    """
    started_statuses = ("active", "complete", "failed")
    task_counts = tasks.groupBy(*STAGE_ATTEMPT_KEYS).agg(*status_counts())
    attempts = stages.filter(F.col("status").isin(*started_statuses)).join(
        task_counts, STAGE_ATTEMPT_KEYS, "left"
    )
    job_stages = jobs.withColumn("stage_id", F.explode_outer("stage_ids"))
    join_condition = """job.log_id = attempt.log_id AND job.stage_id = attempt.stage_id
                  AND (attempt.submitted_ms BETWEEN job.submitted_ms AND job.completed_ms) IS NOT FALSE"""
    not_started = F.expr("job.stage_id IS NOT NULL AND attempt.stage_id IS NULL")
    is_running = F.col("job.status") == "running"
    return (
        job_stages.alias("job")
        .join(attempts.alias("attempt"), F.expr(join_condition), "left")
        .groupBy("job.log_id", "job.job_id", "job.status")
        .agg(
            *(
                F.count_if(F.col("attempt.status") == status).alias(f"{status}_stages")
                for status in started_statuses
            ),
            F.count_if(not_started & is_running).alias("pending_stages"),
            F.count_if(not_started & ~is_running).alias("skipped_stages"),
            *(total(name).alias(f"{name}_tasks") for name in STATUS_COUNTS),
        )
    )


def runaway_jobs(log: EventLog) -> DataFrame:
    """Return the jobs still running in unfinished applications, with their age and task progress.

    Age is relative to the latest timestamp in the job's own log, so the result does not depend on when the query runs.
    """
    starts, ends, app_ends = log.last(
        JobStart=["submitted_ms", "stage_ids", "job_tags"], JobEnd=[], ApplicationEnd=[]
    )
    latest_job_times = (
        starts.groupBy("log_id")
        .agg(F.max("submitted_ms").alias("job_clock"))
        .join(app_ends, "log_id", "anti")
    )
    log, running_jobs = log.narrowed_by(
        join_lookup(starts.join(ends, JOB_KEYS, "anti"), latest_job_times, ["log_id"])
    )

    is_running = F.col("status") == "RUNNING"
    stage_progress = (
        logged_tasks(log, ["stage_id", "launch_ms", "finish_ms"])
        .groupBy(*STAGE_KEYS)
        .agg(
            F.count_if(is_running).alias("running"),
            F.count_if(~is_running).alias("ended"),
            F.min(F.when(is_running, F.col("launch_ms"))).alias("oldest"),
            F.max(F.greatest("launch_ms", "finish_ms")).alias("task_clock"),
        )
    )
    progress = (
        running_jobs.select(*JOB_KEYS, explode_stage_ids())
        .join(stage_progress, STAGE_KEYS)
        .groupBy(*JOB_KEYS)
        .agg(
            F.sum("running").alias("running"),
            F.sum("ended").alias("ended"),
            F.min("oldest").alias("oldest"),
        )
    )
    latest_task_times = stage_progress.groupBy("log_id").agg(
        F.max("task_clock").alias("task_clock")
    )
    return join_lookup(
        running_jobs.join(progress, JOB_KEYS, "left"),
        latest_task_times,
        ["log_id"],
        "left",
    ).selectExpr(
        *JOB_KEYS,
        "job_tags",
        "greatest(job_clock, task_clock) - submitted_ms AS age_ms",
        "coalesce(running, 0) AS running_tasks",
        "coalesce(ended, 0) AS ended_tasks",
        "oldest AS oldest_launch_ms",
    )


def resource_usage_by_run(log: EventLog, runs: DataFrame) -> DataFrame:
    """Aggregate job counts and task metrics per ledger run, using the job group as the run id.

    A stage shared by several jobs is attributed to the first of them, so tasks are not double-counted.
    """
    metrics = ["run_ms", "cpu_ns", "input_bytes", "spill_bytes"]
    (starts,) = log.last(JobStart=["stage_ids", "job_group"])
    job_stages = starts.select(*JOB_KEYS, "job_group", explode_stage_ids())
    stage_job_groups = job_stages.groupBy(*STAGE_KEYS).agg(
        F.min_by("job_group", "job_id").alias("job_group")
    )
    stage_usage = (
        logged_tasks(log, ["stage_id", *metrics], ended_only=True)
        .groupBy(*STAGE_KEYS)
        .agg(
            F.count("*").alias("tasks"), *(F.sum(name).alias(name) for name in metrics)
        )
    )
    run_usage = (
        union_all(
            [
                starts.select("job_group", F.lit(1).alias("jobs")),
                stage_usage.join(stage_job_groups, STAGE_KEYS),
            ]
        )
        .groupBy(F.col("job_group").alias("run_id"))
        .agg(*(total(name).alias(name) for name in ["jobs", "tasks", *metrics]))
    )
    return deduplicate_runs(runs, "transform_name", "status").join(run_usage, "run_id")


def _build_jobs(events: DataFrame) -> DataFrame:
    return (
        events.filter("JobStart IS NOT NULL")
        .withColumn("execution_id", whole_number(F.col("JobStart.execution_text")))
        .selectExpr(
            *JOB_KEYS,
            """CASE WHEN JobEnd IS NULL THEN 'running'
                    WHEN JobEnd.result = 'JobSucceeded' THEN 'succeeded'
                    WHEN JobEnd.result = 'JobFailed' THEN 'failed'
                    ELSE 'unknown' END AS status""",
            "JobStart.submitted_ms",
            "JobEnd.completed_ms",
            "JobEnd.completed_ms - JobStart.submitted_ms AS duration_ms",
            "coalesce(sort_array(array_distinct(array_compact(JobStart.stage_ids))), array()) AS stage_ids",
            "execution_id",
            "JobStart.job_group",
            "JobStart.job_tags",
        )
    )


def _build_stage_attempts(
    starts: DataFrame, ends: DataFrame, submitted: DataFrame, completed: DataFrame
) -> DataFrame:
    started_attempts = union_all(
        [
            completed.withColumn(
                "status", F.expr("if(failure_reason IS NULL, 'complete', 'failed')")
            ),
            submitted.join(completed, STAGE_ATTEMPT_KEYS, "anti").withColumn(
                "status", F.lit("active")
            ),
        ]
    )
    unstarted_stages = (
        starts.join(
            ends.select(*JOB_KEYS, F.lit(True).alias("job_ended")), JOB_KEYS, "left"
        )
        .select("*", F.col("stage_infos.`Stage ID`").alias("described"))
        .select("*", explode_stage_ids())
        .withColumn(
            "info",
            F.expr("get(stage_infos, int(array_position(described, stage_id) - 1))"),
        )
        .groupBy(*STAGE_KEYS)
        .agg(
            F.max_by("info", "line_no").alias("info"),
            F.bool_or(F.isnull("job_ended")).alias("is_awaited"),
        )
        .join(submitted.union(completed), STAGE_KEYS, "anti")
        .selectExpr(
            *STAGE_KEYS,
            "0 AS stage_attempt",
            "if(is_awaited, 'pending', 'skipped') AS status",
            "info.`Stage Name` AS stage_name",
            "info.`Number of Tasks` AS num_tasks",
        )
    )
    return union_all([started_attempts, unstarted_stages]).select(
        *STAGE_ATTEMPT_KEYS, "status", *_STAGE_DETAILS
    )
