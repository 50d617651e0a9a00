"""Reports on transform run history. All reports deduplicate the ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.times import seconds_between
from tarn.functions.values import error_signature, total
from tarn.operators.graphs import resolve_chain_roots
from tarn.operators.intervals import join_points_to_intervals
from tarn.operators.keyed import join_lookup
from tarn.operators.running import Running, with_running
from tarn.session import materialize
from tarn.transforms.ledger import deduplicate_runs


def run_stats(runs: DataFrame) -> DataFrame:
    """Return run statistics and the latest status per transform.

    Includes run, failure and rerun counts. Rows written and mean duration cover successful runs only.
    """
    columns = (
        "transform_name",
        "status",
        "rerun_of",
        "row_count",
        "submitted_at",
        "completed_at",
    )
    is_success = F.col("status") == "succeeded"
    is_failure = F.col("status") == "failed"
    duration_seconds = seconds_between(F.col("submitted_at"), F.col("completed_at"))
    return (
        deduplicate_runs(runs, *columns)
        .groupBy("transform_name")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_failure).alias("failures"),
            F.count("rerun_of").alias("reruns"),
            (F.count_if(is_failure) / F.count("*")).alias("failure_rate"),
            total(F.when(is_success, F.col("row_count"))).alias("rows_written"),
            F.mean(F.when(is_success, duration_seconds)).alias("mean_seconds"),
            F.max(F.when(is_success, F.col("completed_at"))).alias("last_success"),
            F.max_by("status", F.struct("submitted_at", "run_id")).alias("last_status"),
        )
    )


def failure_signatures(runs: DataFrame) -> DataFrame:
    """Group failed runs by error signature to show which errors recur and how many transforms they affect."""
    signature = error_signature(F.col("error_text")).alias("signature")
    return (
        deduplicate_runs(
            runs.filter("status = 'failed'"),
            signature,
            "transform_name",
            "submitted_at",
        )
        .groupBy("signature")
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("transform_name").alias("transforms"),
            F.min("submitted_at").alias("first_seen"),
            F.max("submitted_at").alias("last_seen"),
        )
    )


def revisions(runs: DataFrame) -> DataFrame:
    """Return each transform's revision history, with validity intervals and run and failure counts.

    A revision starts whenever kind, body or output table differs from the previous run. Reruns are excluded because
    they replay old manifests. Definitions are compared by SHA-256 hash to avoid shuffling the bodies.
    """
    order_by = ["submitted_at", "run_id"]
    definition_hash = F.sha2(
        F.to_json(F.struct("kind", "body", "output_table")), 256
    ).alias("declaration")
    failure_flag = (F.col("status") == "failed").cast("int").alias("failed")
    original_runs = deduplicate_runs(
        runs.filter("rerun_of IS NULL"),
        "transform_name",
        "submitted_at",
        "kind",
        definition_hash,
        failure_flag,
    )

    run_aggregates = {
        "previous": Running("max", F.struct(*order_by, "declaration")),
        "later_runs": Running("sum", F.lit(1), "later"),
        "later_failures": Running("sum", F.col("failed"), "later"),
    }
    revision_starts = materialize(
        with_running(original_runs, ["transform_name"], order_by, run_aggregates)
        .filter("declaration IS DISTINCT FROM previous.declaration")
        .withColumns(
            {
                "runs_since": F.expr("later_runs + 1"),
                "failures_since": F.expr("later_failures + failed"),
            }
        )
        .select("transform_name", *order_by, "kind", "runs_since", "failures_since")
    )
    revision_aggregates = {
        "earlier_revisions": Running("sum", F.lit(1)),
        "next": Running(
            "min", F.struct(*order_by, "runs_since", "failures_since"), "later"
        ),
    }
    return with_running(
        revision_starts, ["transform_name"], order_by, revision_aggregates
    ).selectExpr(
        "transform_name",
        "int(earlier_revisions + 1) AS revision",
        "kind",
        "run_id AS first_run_id",
        "submitted_at AS valid_from",
        "next.submitted_at AS valid_to",
        "runs_since - coalesce(next.runs_since, 0) AS runs",
        "failures_since - coalesce(next.failures_since, 0) AS failures",
    )


def concurrent_writers(runs: DataFrame) -> DataFrame:
    """Return pairs of runs with the same output table that overlap in time. Adjacent intervals do not overlap.

    Two runs overlap only if the later one starts while the earlier one is running, so this uses an interval join.
    """
    completed_runs = deduplicate_runs(
        runs.filter("completed_at IS NOT NULL"),
        "output_table",
        "submitted_at",
        "completed_at",
        (F.col("status") == "succeeded").alias("succeeded"),
    )

    def prefix_columns(side: str) -> DataFrame:
        return completed_runs.toDF(
            f"{side}_run_id",
            "output_table",
            f"{side}_from",
            f"{side}_to",
            f"{side}_succeeded",
        )

    first_runs = prefix_columns("first")
    second_runs = prefix_columns("second")
    return (
        join_points_to_intervals(
            first_runs,
            second_runs,
            ["output_table"],
            "first_from",
            "first_to",
            "second_from",
        )
        .filter(
            "first_from < second_to AND (first_from < second_from OR first_run_id < second_run_id)"
        )
        .selectExpr(
            "first_run_id",
            "second_run_id",
            "output_table",
            "second_from AS overlap_from",
            "least(first_to, second_to) AS overlap_to",
            "first_succeeded AND second_succeeded AS both_succeeded",
        )
    )


def rerun_chains(runs: DataFrame) -> DataFrame:
    """Return each run with the root of its rerun chain, and whether any run with the same root succeeded.

    ``root_lost`` is true if the root is itself a rerun of a run missing from the ledger. If a run's chain contains a
    cycle, all columns except ``run_id`` are null.
    """
    edges = deduplicate_runs(runs, "rerun_of", "status").selectExpr(
        "run_id AS node",
        "rerun_of AS parent",
        "struct(run_id, rerun_of IS NOT NULL AS is_lost) AS label",
        "int(status = 'succeeded') AS weight",
    )
    chains = resolve_chain_roots(edges).selectExpr(
        "node AS run_id",
        "if(endless, NULL, last.run_id) AS root_run_id",
        "int(if(endless, NULL, length - 1)) AS hops",
        "if(endless, NULL, last.is_lost) AS root_lost",
        "weight > 0 AS met_success",
    )
    stats_by_root = chains.groupBy("root_run_id").agg(
        F.count("*").alias("family_runs"),
        F.max("met_success").alias("family_succeeded"),
    )
    return join_lookup(chains, stats_by_root, ["root_run_id"], "left").drop(
        "met_success"
    )
