"""Task distributions per stage attempt and host. Inputs must have one row per task, as returned by ``polled_tasks``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.errors import require_non_negative, require_one_of
from tarn.functions.values import total
from tarn.monitoring.tasks import (
    BYTE_METRICS,
    STATUS_COUNTS,
    TASK_METRICS,
    slowest_task,
    status_counts,
)
from tarn.operators.keyed import top_n_per_key, join_lookup
from tarn.operators.quantiles import exact_quantiles
from tarn.operators.reads import sort_key
from tarn.session import materialize

ATTEMPT_KEYS = ["app_id", "stage_id", "stage_attempt"]
SUMMED_METRICS = ("run_ms", "gc_ms", *BYTE_METRICS)
DEFAULT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)
DEFAULT_PAGE_SIZE = 20
# A task is a straggler if its run time exceeds this multiple of the median for its stage attempt.
STRAGGLER_FACTOR = 3

_SORT_ALIASES = {"id": "task_id", "runtime": "run_ms"}
_TIMED_SUCCESS_FILTER = "status = 'SUCCESS' AND run_ms IS NOT NULL"
_SKETCH_ACCURACY = 2000


def stage_totals(tasks: DataFrame) -> DataFrame:
    """Count tasks and sum metrics per stage attempt. ``done_indexes`` deduplicates retries and speculative attempts."""
    return tasks.groupBy(*ATTEMPT_KEYS).agg(
        F.count("*").alias("tasks"),
        *status_counts(),
        F.count_distinct(F.expr("if(status = 'SUCCESS', task_index, NULL)")).alias(
            "done_indexes"
        ),
        F.count_distinct("executor_id").alias("executors"),
        F.min("launch_time").alias("first_launch"),
        *(total(name).alias(name) for name in SUMMED_METRICS),
    )


def task_pages(
    tasks: DataFrame,
    offset: int = 0,
    length: int = DEFAULT_PAGE_SIZE,
    sort_by: str = "id",
    status: str | None = None,
    keys: Sequence[str] = ATTEMPT_KEYS,
) -> DataFrame:
    """Paginate tasks within each stage attempt, adding their 1-based row number as ``place``.

    ``sort_by`` is ``id``, ``runtime`` or a column name, prefixed with ``-`` for descending order. Ties are broken by
    task id, so consecutive pages neither overlap nor skip a task.
    """
    require_non_negative(offset=offset, length=length)
    sort_field = sort_by.removeprefix("-")
    require_one_of("sort_by", sort_field, [*_SORT_ALIASES, *tasks.columns])
    if status is not None:
        require_one_of("status", status.upper(), STATUS_COUNTS.values())
        tasks = tasks.filter(F.col("status") == status.upper())
    order_by = [
        sort_key(
            sort_by.replace(sort_field, _SORT_ALIASES.get(sort_field, sort_field))
        ),
        F.asc("task_id"),
    ]
    return top_n_per_key(tasks, keys, order_by, offset + length).filter(
        F.col("place") > offset
    )


def task_quantiles(
    tasks: DataFrame,
    quantiles: Sequence[float] = DEFAULT_QUANTILES,
    keys: Sequence[str] = ATTEMPT_KEYS,
) -> DataFrame:
    """Compute exact metric quantiles over each stage attempt's successful tasks, one row per ``quantile``."""
    succeeded = materialize(
        tasks.filter("status = 'SUCCESS'")
        .dropna(subset=list(keys))
        .select(*keys, *TASK_METRICS)
    )
    return (
        exact_quantiles(succeeded, keys, TASK_METRICS, quantiles)
        .withColumn("quantile", F.lit([float(quantile) for quantile in quantiles]))
        .select(*keys, F.inline(F.arrays_zip("quantile", *TASK_METRICS)))
    )


def skewed_stages(tasks: DataFrame, factor: float = STRAGGLER_FACTOR) -> DataFrame:
    """Find stage attempts with a straggler task. ``data_skew`` distinguishes skewed input from a slow executor."""
    volume_sql = "coalesce(input_bytes, 0) + coalesce(shuffle_read_bytes, 0) AS volume"
    timed_tasks = materialize(
        tasks.filter(_TIMED_SUCCESS_FILTER).selectExpr(
            *ATTEMPT_KEYS, "task_id", "host", "run_ms", volume_sql
        )
    )
    slowest = timed_tasks.groupBy(*ATTEMPT_KEYS).agg(
        F.count("*").alias("tasks"), slowest_task("host", "volume")
    )
    return (
        slowest.join(
            exact_quantiles(
                timed_tasks, ATTEMPT_KEYS, ["run_ms", "volume"], [0.5, 0.95]
            ),
            ATTEMPT_KEYS,
        )
        .filter(f"run_ms[0] > 0 AND slowest.run_ms > {factor} * run_ms[0]")
        .selectExpr(
            *ATTEMPT_KEYS,
            "tasks",
            "run_ms[0] AS median_ms",
            "run_ms[1] AS p95_ms",
            "slowest.run_ms AS max_ms",
            "slowest.run_ms / run_ms[0] AS skew_ratio",
            "slowest.task_id",
            "slowest.host",
            f"slowest.volume > {factor} * volume[0] AS data_skew",
        )
    )


def host_health(tasks: DataFrame, factor: float = STRAGGLER_FACTOR) -> DataFrame:
    """Compute each host's task failure rate and slowdown relative to the stage attempt median, across applications."""
    tasks = materialize(
        tasks.selectExpr(
            *ATTEMPT_KEYS,
            "host",
            "status",
            "if(status = 'SUCCESS', run_ms, NULL) AS run_ms",
        )
    )
    medians = exact_quantiles(
        tasks.filter(_TIMED_SUCCESS_FILTER), ATTEMPT_KEYS, ["run_ms"], [0.5]
    )
    medians = medians.selectExpr(*ATTEMPT_KEYS, "run_ms[0] AS median_ms").filter(
        "median_ms > 0"
    )
    failed_count = F.count_if(F.col("status") == "FAILED")
    slowdown = F.col("run_ms") / F.col("median_ms")
    return (
        join_lookup(tasks, medians, ATTEMPT_KEYS, "left")
        .groupBy("host")
        .agg(
            F.count("*").alias("tasks"),
            F.count_distinct("app_id").alias("apps"),
            failed_count.alias("failed"),
            (failed_count / F.count("*")).alias("failure_rate"),
            F.mean(slowdown).alias("mean_slowdown"),
            F.count_if(slowdown > factor).alias("stragglers"),
        )
    )


def approx_run_time_quantiles(tasks: DataFrame) -> DataFrame:
    """Estimate task run-time quantiles per application, per day and cluster-wide, using mergeable sketches."""
    scopes_sql = "stack(3, 'app', app_id, 'day', string(date(launch_time)), 'cluster', 'all') AS (scope_name, scope_key)"
    percentiles = F.percentile_approx("run_ms", [0.05, 0.5, 0.95], _SKETCH_ACCURACY)
    return (
        tasks.filter(_TIMED_SUCCESS_FILTER)
        .selectExpr(scopes_sql, "run_ms")
        .groupBy("scope_name", "scope_key")
        .agg(
            F.count("*").alias("tasks"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(["p05_ms", "p50_ms", "p95_ms"])
            ),
            F.max("run_ms").alias("max_ms"),
        )
    )
