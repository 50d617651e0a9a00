"""Executor health, the impact of executor loss, and cached blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.values import total
from tarn.monitoring.tasks import logged_tasks
from tarn.operators.keyed import join_lookup, latest_per_key
from tarn.session import materialize
from tarn.sources.event_log import EventLog

EXECUTOR_KEYS = ["log_id", "executor_id"]
RDD_KEYS = ["log_id", "rdd_id"]

_RDD_BLOCK_PATTERN = r"\Ardd_([0-9]+)_([0-9]+)\z"


def executors(log: EventLog) -> DataFrame:
    """Return all active and dead executors, including ``driver``, with metric totals for their finished tasks."""
    executor_info = (
        log.by_id(
            ExecutorAdded=["host", "cores"],
            BlockManagerAdded=["host", "max_memory"],
            ExecutorRemoved=["remove_reason"],
            ExecutorExcluded=[],
        )
        .filter("ExecutorAdded IS NOT NULL OR BlockManagerAdded IS NOT NULL")
        .selectExpr(
            *EXECUTOR_KEYS,
            "coalesce(ExecutorAdded.host, BlockManagerAdded.host) AS host",
            "ExecutorAdded.cores AS total_cores",
            "BlockManagerAdded.max_memory",
            "ExecutorRemoved IS NULL AS is_active",
            "ExecutorRemoved.remove_reason",
            "ExecutorExcluded IS NOT NULL AS is_excluded",
        )
    )
    metrics = [
        "run_ms",
        "gc_ms",
        "input_bytes",
        "remote_read_bytes",
        "local_read_bytes",
        "shuffle_write_bytes",
    ]
    task_totals = (
        logged_tasks(log, ["executor_id", *metrics], ended_only=True)
        .groupBy(*EXECUTOR_KEYS)
        .agg(
            F.count("*").alias("tasks"),
            F.count_if(F.col("status") == "FAILED").alias("failed_tasks"),
            total("run_ms").alias("run_ms"),
            total("gc_ms").alias("gc_ms"),
            total("input_bytes").alias("input_bytes"),
            (total("remote_read_bytes") + total("local_read_bytes")).alias(
                "shuffle_read_bytes"
            ),
            total("shuffle_write_bytes").alias("shuffle_write_bytes"),
        )
    )
    return _with_totals(executor_info, task_totals)


def lost_executors(log: EventLog) -> DataFrame:
    """Return removed executors with the removal reason, failed task counts and time spent on those tasks."""
    log, removed_executors = log.narrowed_by(
        log.by_id(
            ExecutorAdded=["host", "added_ms"],
            ExecutorRemoved=["removed_ms", "remove_reason"],
        )
        .filter("ExecutorRemoved IS NOT NULL")
        .selectExpr(
            *EXECUTOR_KEYS,
            "ExecutorAdded.host",
            "ExecutorRemoved.removed_ms",
            "ExecutorRemoved.remove_reason",
            "ExecutorRemoved.removed_ms - ExecutorAdded.added_ms AS lifetime_ms",
        )
    )
    failure_totals = (
        logged_tasks(
            log,
            ["executor_id", "stage_id", "reason", "launch_ms", "finish_ms"],
            ended_only=True,
        )
        .filter("status = 'FAILED'")
        .groupBy(*EXECUTOR_KEYS)
        .agg(
            F.count("*").alias("failed_tasks"),
            F.count_if(
                F.col("reason").isin("ExecutorLostFailure", "Resubmitted")
            ).alias("lost_tasks"),
            F.count_distinct("stage_id").alias("stages_hit"),
            F.sum(F.col("finish_ms") - F.col("launch_ms")).alias("wasted_ms"),
        )
    )
    return _with_totals(removed_executors, failure_totals)


def core_utilization(log: EventLog) -> DataFrame:
    """Compute the core time allocated to executors, used by finished tasks and wasted on unsuccessful ones, per log.

    An executor that was never removed counts as allocated until the application ends or, if the log is incomplete,
    until the application's last task finishes.
    """
    added, removed, app_ends = log.last(
        ExecutorAdded=["cores", "added_ms"],
        ExecutorRemoved=["removed_ms"],
        ApplicationEnd=["end_ms"],
    )
    lifetimes = added.dropna(subset=["cores", "added_ms"]).join(
        removed.drop("line_no"), EXECUTOR_KEYS, "left"
    )
    duration = F.col("finish_ms") - F.col("launch_ms")
    task_totals = (
        logged_tasks(log, ["launch_ms", "finish_ms"], ended_only=True)
        .filter("finish_ms >= launch_ms")
        .groupBy("log_id")
        .agg(
            F.sum(duration).alias("busy_ms"),
            F.sum(F.when(F.col("status") != "SUCCESS", duration)).alias("wasted_ms"),
            F.max("finish_ms").alias("last_finish_ms"),
        )
    )
    allocated_core_ms = F.expr(
        "cores * greatest(coalesce(removed_ms, end_ms, last_finish_ms) - added_ms, 0)"
    )
    return (
        join_lookup(
            lifetimes, task_totals.join(app_ends, "log_id", "full"), ["log_id"], "left"
        )
        .groupBy("log_id")
        .agg(
            F.count("*").alias("executors"),
            F.sum(allocated_core_ms).alias("held_ms"),
            *(
                F.zeroifnull(F.max(name)).alias(name)
                for name in ("busy_ms", "wasted_ms")
            ),
        )
        .withColumn("utilization", F.try_divide("busy_ms", "held_ms"))
    )


def held_blocks(log: EventLog) -> DataFrame:
    """Return the block replicas still cached on executors at the end of each log, with their RDD metadata.

    A replica is dropped when its size reaches zero, its executor is removed or its RDD is unpersisted. Block updates
    are only logged with ``spark.eventLog.logBlockUpdates.enabled``.
    """
    updates, removals, unpersists, submitted_stages, completed_stages = log.last(
        BlockUpdated=["memory_bytes", "disk_bytes"],
        ExecutorRemoved=[],
        UnpersistRDD=[],
        StageSubmitted=["rdds"],
        StageCompleted=["rdds"],
    )
    rdd_info = submitted_stages.union(completed_stages).selectExpr(
        "log_id", "line_no", "inline(rdds) AS (rdd_id, rdd_name, num_partitions)"
    )
    block_id_columns = {
        name: F.regexp_extract("block_id", _RDD_BLOCK_PATTERN, group).try_cast("bigint")
        for group, name in enumerate(["rdd_id", "partition_index"], start=1)
    }
    return (
        updates.withColumns(block_id_columns)
        .filter("rdd_id IS NOT NULL AND (memory_bytes > 0 OR disk_bytes > 0)")
        .join(
            removals.withColumnRenamed("line_no", "removed_at"), EXECUTOR_KEYS, "left"
        )
        .join(
            unpersists.withColumnRenamed("line_no", "unpersisted_at"), RDD_KEYS, "left"
        )
        .filter("line_no = greatest(line_no, removed_at, unpersisted_at)")
        .transform(
            join_lookup,
            latest_per_key(rdd_info, RDD_KEYS, ["line_no"]).drop("line_no"),
            RDD_KEYS,
            "left",
        )
        .select(
            *RDD_KEYS,
            "partition_index",
            "executor_id",
            "memory_bytes",
            "disk_bytes",
            "rdd_name",
            "num_partitions",
        )
    )


def cached_datasets(blocks: DataFrame) -> DataFrame:
    """Aggregate cached blocks by dataset and executor, and add dataset-level totals that include replicas."""
    blocks = materialize(blocks)
    per_dataset = blocks.groupBy(*RDD_KEYS, "rdd_name", "num_partitions").agg(
        F.count_distinct("partition_index").alias("cached_partitions"),
        total("memory_bytes").alias("rdd_memory_bytes"),
        total("disk_bytes").alias("rdd_disk_bytes"),
    )
    per_executor = blocks.groupBy(*RDD_KEYS, "executor_id").agg(
        F.count("*").alias("blocks"),
        *(total(name).alias(name) for name in ("memory_bytes", "disk_bytes")),
    )
    dataset_columns = [name for name in per_dataset.columns if name not in RDD_KEYS]
    return per_executor.join(per_dataset, RDD_KEYS).select(
        *RDD_KEYS,
        "executor_id",
        *dataset_columns,
        "blocks",
        "memory_bytes",
        "disk_bytes",
    )


def _with_totals(executors: DataFrame, totals: DataFrame) -> DataFrame:
    return executors.join(totals, EXECUTOR_KEYS, "left").fillna(
        0, [name for name in totals.columns if name not in EXECUTOR_KEYS]
    )
