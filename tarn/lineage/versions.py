"""Lineage between dataset versions, keyed by ``(table_name, version_text)``. Runs of any status are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.catalog.snapshots import rolled_back
from tarn.errors import require_one_of
from tarn.functions.values import is_non_empty
from tarn.lineage.model import run_versions
from tarn.operators.graphs import nearest_origins, shortest_paths
from tarn.operators.keyed import join_lookup, union_all
from tarn.operators.reads import require_rows
from tarn.session import materialize
from tarn.transforms.ledger import has_unpinned_input, explode_run_inputs

VERSION_KEY = ["table_name", "version_text"]
DIRECTIONS = ("upstream", "downstream")


def version_usage(runs: DataFrame) -> DataFrame:
    """Return one row per version and consumer run, with the version's first producer run and producer count.

    A version that was produced but never consumed has one row with null consumer columns.
    """
    usage = run_versions(runs).select(
        "run_id", "transform_name", "submitted_at", "relationship", *VERSION_KEY
    )
    usage = materialize(usage.distinct())
    consumers = usage.filter("relationship = 'consumedVersion'").selectExpr(
        *VERSION_KEY,
        "run_id AS consumer_run_id",
        "transform_name AS consumer_transform",
    )
    producers = (
        usage.filter("relationship = 'producedVersion'")
        .groupBy(*VERSION_KEY)
        .agg(
            F.expr("min(struct(submitted_at, run_id, transform_name)) AS first"),
            F.count("*").alias("producers"),
        )
    )
    # A full outer join would be equivalent, but Spark cannot split skewed partitions for that join type.
    consumed = join_lookup(consumers, producers, VERSION_KEY, "left")
    unconsumed = producers.join(
        consumers.select(*VERSION_KEY).distinct(), VERSION_KEY, "anti"
    )
    return union_all([consumed, unconsumed]).selectExpr(
        *VERSION_KEY,
        "consumer_run_id",
        "consumer_transform",
        "first.run_id AS producer_run_id",
        "first.transform_name AS producer_transform",
        "coalesce(producers, 0) AS producers",
    )


def upstream_versions(runs: DataFrame) -> DataFrame:
    """Return each version's transitive upstream versions, excluding itself, with the shortest distance in ``hops``."""
    return (
        shortest_paths(_derivation_edges(runs))
        .filter("source <> target")
        .select("target.*", "source.*", "hops")
        .toDF(*VERSION_KEY, "upstream_table", "upstream_version", "hops")
    )


def trace_lineage(
    runs: DataFrame, table: str, version: str | None = None, direction: str = "upstream"
) -> DataFrame:
    """Return the versions upstream or downstream of one or all versions of a table, with the minimum ``hops``.

    The requested versions are included at 0 hops, and only returned versions are traversed. Fails if none match.
    """
    require_one_of("direction", direction, DIRECTIONS)
    requested = run_versions(runs).filter(F.col("table_name") == table)
    if version:
        requested = requested.filter(F.col("version_text") == version)
    origins = requested.select(
        F.struct(*VERSION_KEY).alias("node"), F.lit(0).alias("label")
    ).distinct()
    edges = (
        _derivation_edges(runs)
        if direction == "downstream"
        else _derivation_edges(runs).toDF("target", "source")
    )
    return require_rows(
        nearest_origins(edges, origins), f"version of table {table!r}"
    ).select("node.*", "hops")


def rolled_back_lineage(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return rolled-back versions (at 0 ``hops``) and all downstream versions, which still contain rolled-back data.

    ``rolled_back_id`` is the nearest rolled-back snapshot, with ties broken by the lowest ID.
    """
    version = "struct(table_name, string(snapshot_id) AS version_text) AS node"
    affected = nearest_origins(
        _derivation_edges(runs),
        rolled_back(snapshots).selectExpr(version, "snapshot_id AS label"),
    )
    return affected.selectExpr("node.*", "hops", "label AS rolled_back_id")


def irreproducible_versions(runs: DataFrame) -> DataFrame:
    """Return versions that cannot be reproduced because they depend, directly or transitively, on an unpinned read.

    ``hops`` is the distance to the nearest unpinned read and ``origin_run_id`` is its run (the lowest ID on a tie).
    """
    origins = (
        _runs_with_output(runs)
        .filter(has_unpinned_input())
        .groupBy(F.col("target").alias("node"))
    )
    affected = nearest_origins(
        _derivation_edges(runs), origins.agg(F.min("run_id").alias("label"))
    )
    return affected.selectExpr("node.*", "hops", "label AS origin_run_id")


def _runs_with_output(runs: DataFrame) -> DataFrame:
    target = F.expr(
        "struct(output_table AS table_name, output_snapshot_id AS version_text)"
    )
    return runs.filter(
        is_non_empty(F.col("output_table"), F.col("output_snapshot_id"))
    ).withColumn("target", target)


def _derivation_edges(runs: DataFrame) -> DataFrame:
    """Return edges from each run's pinned input versions to its output version."""
    pinned = explode_run_inputs(_runs_with_output(runs), "target").filter(
        is_non_empty(F.col("table_name"), F.col("as_of_version"))
    )
    return pinned.selectExpr(
        "struct(table_name, as_of_version AS version_text) AS source", "target"
    )
