"""Reports on lineage listener events, which record the tables that jobs actually read and wrote.

Rows with the same ``event_id`` are duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.functions.sketches import distinct_sketch
from tarn.functions.values import list_length
from tarn.operators.reads import BoundedResult, filter_latest_minutes
from tarn.transforms.ledger import deduplicate_runs

DEFAULT_EVENT_LIMIT = 20


def recent_events(
    events: DataFrame, runs: DataFrame, limit: int = DEFAULT_EVENT_LIMIT
) -> DataFrame:
    """Return the latest events by event time, each with its run's status from the ledger."""
    columns = [
        "event_id",
        "event_time",
        "event_type",
        "activity_id",
        "job_name",
        "run_id",
    ]
    counts = [
        list_length(F.col(f"{side}_tables")).alias(f"{side}_count")
        for side in ("input", "output")
    ]
    events = filter_latest_minutes(events, "event_time", limit)
    newest_first = (
        events.select(*columns, *counts)
        .distinct()
        .orderBy(F.desc("event_time"), F.desc("event_id"))
    )
    page = BoundedResult(newest_first, limit).numbered()
    # The page is small, so the semi join filters the ledger without shuffling it.
    run_statuses = deduplicate_runs(
        runs.join(page, "run_id", "semi"), F.col("status").alias("run_status")
    )
    return page.join(run_statuses, "run_id", "left").select(*page.columns, "run_status")


def undeclared_reads(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the tables that each recorded run read but did not declare in its manifest."""
    observed_reads = (
        _explode_table_reads(
            events.dropna(subset=["run_id"]), "run_id", "activity_id", "event_time"
        )
        .groupBy("run_id", "table_name")
        .agg(
            F.count_distinct("activity_id").alias("activities"),
            F.min("event_time").alias("first_seen"),
        )
    )
    declared_inputs = deduplicate_runs(
        runs, "transform_name", F.col("inputs.table_name").alias("declared")
    )
    return (
        observed_reads.join(declared_inputs, "run_id")
        .filter("array_contains(declared, table_name) IS NOT TRUE")
        .select("run_id", "table_name", "transform_name", "activities", "first_seen")
    )


def table_readers(events: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Return event counts per table and day with reads, plus approximate distinct readers over a trailing window.

    Daily HyperLogLog sketches are built once and merged, which avoids duplicating events across overlapping windows.
    """
    read_day = F.col("event_time").cast("date").alias("read_day")
    daily_stats = (
        _explode_table_reads(
            events.select(
                "event_id", "activity_id", "job_name", "input_tables", read_day
            ).distinct(),
            "*",
        )
        .groupBy("table_name", "read_day")
        .agg(
            F.count("*").alias("day_events"),
            F.expr(distinct_sketch("activity_id")).alias("activities"),
            F.expr(distinct_sketch("job_name")).alias("jobs"),
        )
    )
    window = (
        Window.partitionBy("table_name")
        .orderBy(F.unix_date("read_day"))
        .rangeBetween(1 - trailing_days, 0)
    )
    rolling_counts = (
        F.hll_sketch_estimate(F.hll_union_agg(sketch).over(window)).alias(
            f"week_{sketch}"
        )
        for sketch in ("activities", "jobs")
    )
    return daily_stats.select("table_name", "read_day", "day_events", *rolling_counts)


def _explode_table_reads(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event and distinct input table."""
    tables = F.explode(F.array_distinct("input_tables")).alias("table_name")
    return events.select(*columns, tables).dropna(subset=["table_name"])
