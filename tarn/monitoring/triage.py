"""Root cause analysis of slow and failed jobs, drilling down from application to job, stage and task across all logs.

Jobs and stages are filtered first, using the low-volume control events. Tasks are analyzed only for the selected stages.
"""

from __future__ import annotations

from graphlib import TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.values import first_line, total
from tarn.monitoring.jobs import (
    JOB_KEYS,
    STAGE_KEYS,
    STAGE_ATTEMPT_KEYS,
    explode_stage_ids,
)
from tarn.monitoring.stages import STRAGGLER_FACTOR
from tarn.monitoring.tasks import logged_tasks, slowest_task
from tarn.operators.keyed import latest_per_key
from tarn.operators.quantiles import exact_quantiles
from tarn.session import materialize
from tarn.sources.event_log import EventLog


def slow_jobs(log: EventLog, factor: float = STRAGGLER_FACTOR) -> DataFrame:
    """Find each log's longest job, its longest stage attempt and that attempt's slowest task, with a likely ``cause``."""
    starts, ends, completed = log.last(
        JobStart=["submitted_ms", "stage_ids"],
        JobEnd=["completed_ms"],
        StageCompleted=["submitted_ms", "completed_ms"],
    )
    jobs = starts.join(ends, JOB_KEYS).selectExpr(
        *JOB_KEYS, "completed_ms - submitted_ms AS job_ms", "stage_ids"
    )
    longest_jobs = latest_per_key(
        jobs.dropna(subset=["job_ms"]), ["log_id"], ["job_ms", -F.col("job_id")]
    )
    attempts = completed.selectExpr(
        *STAGE_ATTEMPT_KEYS, "completed_ms - submitted_ms AS stage_ms"
    ).dropna()
    candidates = longest_jobs.select("log_id", explode_stage_ids()).join(
        attempts, STAGE_KEYS
    )
    longest_stages = latest_per_key(
        candidates,
        ["log_id"],
        ["stage_ms", -F.col("stage_id"), -F.col("stage_attempt")],
    )
    log, bottlenecks = log.narrowed_by(
        longest_jobs.drop("stage_ids").join(longest_stages, "log_id", "left")
    )

    columns = ["stage_id", "stage_attempt", "executor_id", "host", "reason", "run_ms"]
    tasks = materialize(
        logged_tasks(log, columns, ended_only=True).join(
            bottlenecks, STAGE_ATTEMPT_KEYS, "semi"
        )
    )
    timed_tasks = tasks.filter("status = 'SUCCESS' AND run_ms IS NOT NULL")
    medians = exact_quantiles(timed_tasks, ["log_id"], ["run_ms"], [0.5]).selectExpr(
        "log_id", "run_ms[0] AS median_run_ms"
    )
    executor_losses = (
        tasks.filter("reason = 'ExecutorLostFailure'")
        .selectExpr("log_id", "true AS lost_executor")
        .distinct()
    )
    return (
        bottlenecks.join(
            timed_tasks.groupBy("log_id").agg(slowest_task("executor_id", "host")),
            "log_id",
            "left",
        )
        .join(medians, "log_id", "left")
        .join(executor_losses, "log_id", "left")
        .withColumn("skew_ratio", F.try_divide("slowest.run_ms", "median_run_ms"))
        .selectExpr(
            *bottlenecks.columns,
            "slowest.task_id",
            "slowest.executor_id",
            "slowest.host",
            "slowest.run_ms AS max_run_ms",
            "median_run_ms",
            "skew_ratio",
            f"""CASE WHEN lost_executor THEN 'lost_executor'
                     WHEN skew_ratio > {factor} THEN 'skew'
                     ELSE 'other' END AS cause""",
        )
    )


def failed_jobs(log: EventLog) -> DataFrame:
    """Return each failed job with its last failed stage attempt and that attempt's most common task failure cause."""
    starts, ends, completed = log.last(
        JobStart=["stage_ids"],
        JobEnd=["result", "message"],
        StageCompleted=["failure_reason"],
    )
    job_failures = ends.filter("result = 'JobFailed'").select(
        *JOB_KEYS, first_line(F.col("message")).alias("message")
    )
    candidates = starts.select(*JOB_KEYS, explode_stage_ids()).join(
        completed.filter("failure_reason IS NOT NULL"), STAGE_KEYS
    )
    last_failed_attempts = latest_per_key(
        candidates.drop("failure_reason"), JOB_KEYS, ["line_no"]
    ).drop("line_no")
    log, jobs_with_attempts = log.narrowed_by(
        job_failures.join(last_failed_attempts, JOB_KEYS, "left")
    )

    task_failures = (
        logged_tasks(
            log,
            ["stage_id", "stage_attempt", "host", "reason", "error_class"],
            ended_only=True,
        )
        .filter("status = 'FAILED'")
        .withColumn("cause", F.coalesce("error_class", "reason"))
    )
    failure_counts = task_failures.groupBy(*STAGE_ATTEMPT_KEYS).agg(
        F.count("*").alias("failed_tasks"),
        F.count_distinct("host").alias("failed_hosts"),
    )
    cause_counts = (
        task_failures.dropna(subset=["cause"])
        .groupBy(*STAGE_ATTEMPT_KEYS, "cause")
        .count()
    )
    top_causes = cause_counts.groupBy(*STAGE_ATTEMPT_KEYS).agg(
        F.expr("min_by(cause, struct(-count, cause)) AS top_cause")
    )
    return (
        jobs_with_attempts.join(
            failure_counts.join(top_causes, STAGE_ATTEMPT_KEYS, "left"),
            STAGE_ATTEMPT_KEYS,
            "left",
        )
        .fillna({"failed_tasks": 0, "failed_hosts": 0})
        .select(
            *jobs_with_attempts.columns, "failed_tasks", "failed_hosts", "top_cause"
        )
    )


def critical_paths(log: EventLog) -> DataFrame:
    """Compute each job's total stage duration and the duration of the critical path through its stage DAG.

    Only attempts submitted at or after job submission are counted, so skipped and reused stages have zero cost.
    """
    starts, completed = log.last(
        JobStart=["submitted_ms", "stage_infos"],
        StageCompleted=["submitted_ms", "completed_ms"],
    )
    stage_infos = starts.select(
        *JOB_KEYS,
        F.col("submitted_ms").alias("job_submitted_ms"),
        F.inline("stage_infos"),
    )
    stages = stage_infos.groupBy(
        *JOB_KEYS, "job_submitted_ms", F.col("Stage ID").alias("stage_id")
    ).agg(F.flatten(F.collect_list("Parent IDs")).alias("parents"))
    stage_duration = total(
        F.expr(
            "if(submitted_ms >= job_submitted_ms, completed_ms - submitted_ms, NULL)"
        )
    )
    return (
        stages.dropna(subset=["stage_id"])
        .join(completed, STAGE_KEYS, "left")
        .groupBy(*JOB_KEYS, "stage_id", "parents")
        .agg(stage_duration.alias("cost"))
        .groupBy(*JOB_KEYS)
        # The collected list is bounded in size, because all of a job's stages come from a single log line.
        .agg(
            F.collect_list(F.struct("stage_id", "parents", "cost")).alias("dag"),
            F.sum("cost").alias("work_ms"),
        )
        .withColumn("path", _longest_path(F.col("dag")))
        .selectExpr(*JOB_KEYS, "bigint(size(dag)) AS stages", "work_ms", "path.*")
    )


def _longest_path(dags: Column) -> Column:
    """Return the cost and final stage id of the longest path in each stage DAG, breaking ties by lowest stage id."""
    result_type = pa.struct(
        [("critical_ms", pa.int64()), ("last_stage_id", pa.int64())]
    )

    def find_longest_path(stages: list[dict]) -> tuple[int, int]:
        costs = {stage["stage_id"]: stage["cost"] for stage in stages}
        parents = {
            stage["stage_id"]: costs.keys() & stage["parents"] for stage in stages
        }
        for stage_id in TopologicalSorter(parents).static_order():
            costs[stage_id] += max(
                (costs[parent] for parent in parents[stage_id]), default=0
            )
        last_stage_id = max(sorted(costs), key=costs.get)
        return costs[last_stage_id], last_stage_id

    @F.arrow_udf("critical_ms bigint, last_stage_id bigint")
    def longest_path_udf(batch: pa.Array) -> pa.Array:
        return pa.array(map(find_longest_path, batch.to_pylist()), result_type)

    return longest_path_udf(dags)
