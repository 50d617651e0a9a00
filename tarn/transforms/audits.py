"""Reproducibility audits that check recorded runs against the snapshot log and their stored outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.catalog.snapshots import COMMIT_ORDER
from tarn.functions.values import is_non_empty
from tarn.operators.keyed import join_lookup, latest_per_key, union_all
from tarn.operators.running import Running, with_running
from tarn.session import materialize
from tarn.transforms.ledger import (
    deduplicate_runs,
    has_unpinned_input,
    explode_run_inputs,
)


def unpinned_reads(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return unpinned inputs with the snapshot that was current at submission and the number of commits since.

    If ``commits_since`` is greater than 0, a rerun would read a different snapshot.
    """
    reads = (
        explode_run_inputs(runs, "run_id", "transform_name", "submitted_at")
        .filter(
            is_non_empty(F.col("table_name")) & ~is_non_empty(F.col("as_of_version"))
        )
        .drop("as_of_version")
        .distinct()
    )
    aggregates = {
        "current": Running(
            "max", F.when(~F.col("is_read"), F.struct("time", "newest_id"))
        ),
        "commits_since": Running("sum", F.col("commits"), "later"),
    }
    timeline = _build_timeline(snapshots, reads, aggregates)
    return timeline.filter("is_read").selectExpr(
        "run_id",
        "table_name",
        "transform_name",
        "current.newest_id AS snapshot_id",
        "commits_since",
    )


def stale_pins(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return inputs whose pinned version was already superseded at submission, and how many commits behind it was.

    The lag is a difference of cumulative commit counts per table, which avoids joining each pin to every later commit.
    """
    is_rerun = F.col("rerun_of").isNotNull().alias("is_rerun")
    pins = (
        explode_run_inputs(runs, "run_id", "submitted_at", is_rerun)
        .filter(is_non_empty(F.col("as_of_version")))
        .distinct()
    )
    aggregates = {
        "commits_before": Running("sum", F.col("commits")),
        "outdated_since": Running(
            "min", F.when(~F.col("is_read"), F.col("time")), "later"
        ),
    }
    timeline = materialize(_build_timeline(snapshots, pins, aggregates))
    commits = timeline.filter("NOT is_read").selectExpr(
        "table_name",
        "time AS committed_at",
        "commits_before + commits AS commits_through",
        "outdated_since",
    )
    versions = snapshots.join(commits, ["table_name", "committed_at"]).selectExpr(
        "table_name",
        "string(snapshot_id) AS as_of_version",
        "snapshot_id",
        "commits_through",
        "outdated_since",
    )
    return (
        timeline.filter("is_read")
        .drop("outdated_since")
        .join(versions, ["table_name", "as_of_version"])
        .withColumn("commits_behind", F.expr("commits_before - commits_through"))
        .filter("commits_behind > 0")
        .select(
            "run_id",
            "snapshot_id",
            "table_name",
            "commits_behind",
            "outdated_since",
            "is_rerun",
        )
    )


def misattributed_snapshots(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return successful runs whose lineage is wrong because they did not commit their recorded output snapshot.

    ``problem`` is ``not_recorded``, ``unknown_snapshot`` or ``written_by_another``. ``own_snapshot_id`` is the latest
    snapshot that the run actually committed to its output table, if any.
    """
    recorded_outputs = deduplicate_runs(
        runs.filter("status = 'succeeded'"), "output_table", "output_snapshot_id"
    )
    snapshot_writers = snapshots.selectExpr(
        "table_name AS output_table",
        "string(snapshot_id) AS output_snapshot_id",
        "struct(run_id) AS writer",
    )
    commits = snapshots.selectExpr(
        "run_id", "table_name AS output_table", *COMMIT_ORDER
    )
    latest_commits = latest_per_key(commits, ["run_id", "output_table"], COMMIT_ORDER)
    return (
        recorded_outputs.join(
            snapshot_writers, ["output_table", "output_snapshot_id"], "left"
        )
        .filter("writer.run_id IS DISTINCT FROM run_id")
        .join(latest_commits, ["run_id", "output_table"], "left")
        .selectExpr(
            "run_id",
            "output_table",
            "output_snapshot_id",
            """CASE WHEN coalesce(output_snapshot_id, '') = '' THEN 'not_recorded'
                    WHEN writer IS NULL THEN 'unknown_snapshot'
                    ELSE 'written_by_another' END AS problem""",
            "writer.run_id AS written_by",
            "snapshot_id AS own_snapshot_id",
        )
    )


def verify_reruns(runs: DataFrame, output_rows: DataFrame) -> DataFrame:
    """Compare each successful rerun's output with the original run's output, as multisets of rows.

    ``output_rows`` holds the rows by ``snapshot_id``; pairs with no rows on one or both sides are excluded. The join
    starts from the smaller output of each pair, so a large output shared by many pairs is not replicated for each one.
    """
    successful_runs = deduplicate_runs(
        runs.filter("status = 'succeeded' AND output_snapshot_id IS NOT NULL"),
        "rerun_of",
        "output_snapshot_id",
        F.coalesce("inputs", F.array()).alias("inputs"),
    )
    original_runs = successful_runs.select(
        F.col("run_id").alias("rerun_of"),
        F.col("output_snapshot_id").alias("original"),
        F.col("inputs").alias("original_inputs"),
        (~has_unpinned_input()).alias("all_pinned"),
    )
    pairs = materialize(
        successful_runs.join(original_runs, "rerun_of").selectExpr(
            "run_id",
            "rerun_of AS original_id",
            "original",
            "output_snapshot_id AS rerun",
            "inputs <=> original_inputs AS same_inputs",
            "all_pinned",
        )
    )

    snapshot_ids = pairs.select(
        F.explode(F.array("original", "rerun")).alias("snapshot")
    ).distinct()
    content = F.struct(
        *(name for name in output_rows.columns if name != "snapshot_id")
    ).alias("content")
    rows = output_rows.select(
        F.col("snapshot_id").cast("string").alias("snapshot"), content
    )
    row_counts = materialize(
        join_lookup(rows, snapshot_ids, ["snapshot"], "semi")
        .groupBy("snapshot", "content")
        .count()
    )

    def count_rows(side: str) -> DataFrame:
        return row_counts.groupBy(F.col("snapshot").alias(side)).agg(
            F.sum("count").alias(f"{side}_rows")
        )

    pair_sizes = join_lookup(
        join_lookup(pairs, count_rows("original"), ["original"]),
        count_rows("rerun"),
        ["rerun"],
    ).selectExpr(
        "*",
        "if(rerun_rows <= original_rows, rerun, original) AS smaller",
        "if(rerun_rows <= original_rows, original, rerun) AS larger",
    )
    shared_counts = (
        row_counts.toDF("smaller", "content", "smaller_copies")
        .join(pair_sizes.select("smaller", "larger").distinct(), "smaller")
        .join(
            row_counts.toDF("larger", "content", "larger_copies"), ["larger", "content"]
        )
        .groupBy("smaller", "larger")
        .agg(F.sum(F.least("smaller_copies", "larger_copies")).alias("shared_rows"))
    )
    return (
        pair_sizes.join(shared_counts, ["smaller", "larger"], "left")
        .fillna({"shared_rows": 0})
        .selectExpr(
            "run_id",
            "original_id",
            "original_rows - shared_rows AS only_original",
            "rerun_rows - shared_rows AS only_rerun",
            "original_rows = shared_rows AND rerun_rows = shared_rows AS identical",
            "same_inputs",
            "all_pinned",
        )
    )


def _build_timeline(
    snapshots: DataFrame, reads: DataFrame, aggregates: dict[str, Running]
) -> DataFrame:
    """Compute running aggregates over each table's commits and reads in time order. Commits sort first on ties."""
    commits = snapshots.groupBy("table_name", F.col("committed_at").alias("time")).agg(
        F.count("*").alias("commits"),
        F.max("snapshot_id").alias("newest_id"),
        F.lit(False).alias("is_read"),
    )
    reads = reads.withColumnRenamed("submitted_at", "time").withColumn(
        "is_read", F.lit(True)
    )
    return with_running(
        union_all([commits, reads]), ["table_name"], ["time", "is_read"], aggregates
    )
