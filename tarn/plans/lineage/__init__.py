"""Jobs that build, validate and query the lineage graph."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.lineage import listener, model, tables, versions
from tarn.lineage.graph import (
    LineageGraph,
    find_invalid_edges,
    changesets_to_graph,
    verify_chains,
    with_endpoint_types,
)
from tarn.plans.lake import open_warehouse
from tarn.sources.tables import read_table

logger = logging.getLogger(__name__)


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the full ledger into graph edges of the five relationship types."""
    return model.run_edges(_read_runs(spark, data_dir))


def lineage_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the full ledger into the graph tables and return the stored nodes."""
    graph = LineageGraph(open_warehouse(spark, warehouse_dir))
    logger.info(
        "ingested the ledger: %s", graph.ingest_runs(_read_runs(spark, data_dir))
    )
    return model.with_properties(graph.nodes()).selectExpr(
        "node_id",
        "node_type",
        "properties.name AS node_name",
        "properties.externalToolId AS external_id",
        "properties.kind",
        "properties.status",
        "properties.rowCount AS row_count",
    )


def lineage_ingest_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest the latest successful run into the graph and return the stored edges with their endpoint types.

    The run is ingested twice to simulate a retry. Ingestion is idempotent, so the graph stores it once.
    """
    runs = _read_runs(spark, data_dir)
    (run_id,) = (
        runs.filter("status = 'succeeded'")
        .agg(F.max_by("run_id", F.struct("submitted_at", "run_id")))
        .first()
    )
    graph = LineageGraph(open_warehouse(spark, warehouse_dir))
    for attempt in (1, 2):
        logger.info("push %d of one run: %s", attempt, graph.ingest_run(runs, run_id))
    return with_endpoint_types(graph.edges(), graph.nodes())


def graph_changeset_upsert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the changesets to the graph tables and return the stored nodes with their degrees."""
    graph = LineageGraph(open_warehouse(spark, warehouse_dir))
    logger.info(
        "applied change sets: %s",
        graph.apply_changesets(read_table(spark, data_dir, "graph_changesets")),
    )
    return graph.nodes_with_degrees()


def graph_validate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted edges whose endpoints are missing or have the wrong type for the relationship."""
    return find_invalid_edges(
        *changesets_to_graph(read_table(spark, data_dir, "graph_changesets"))
    )


def graph_verify_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each run in the submitted graph links to its transform, its application and existing versions."""
    return verify_chains(
        *changesets_to_graph(read_table(spark, data_dir, "graph_changesets"))
    )


def version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer and consumer runs of each dataset version."""
    return versions.version_usage(_read_runs(spark, data_dir))


def lineage_upstream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all upstream versions of each dataset version, with their distance."""
    return versions.upstream_versions(_read_runs(spark, data_dir))


def irreproducible_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dataset versions downstream of an unpinned read."""
    return versions.irreproducible_versions(_read_runs(spark, data_dir))


def rolled_back_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rolled-back dataset versions and their downstream versions."""
    return versions.rolled_back_lineage(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "table_snapshots")
    )


def lineage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downstream tables that a change to each table would affect."""
    return tables.table_impact(_read_runs(spark, data_dir))


def rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into independent components and assign rebuild levels in dependency order."""
    return tables.rebuild_order(_read_runs(spark, data_dir))


def recent_lineage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 latest lineage listener events, each with its run's outcome from the ledger."""
    return listener.recent_events(
        read_table(spark, data_dir, "lineage_events"), _read_runs(spark, data_dir)
    )


def undeclared_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observed table reads that are not declared in the run's manifest."""
    return listener.undeclared_reads(
        read_table(spark, data_dir, "lineage_events"), _read_runs(spark, data_dir)
    )


def table_readers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, how many activities and jobs read each table in the trailing week."""
    return listener.table_readers(read_table(spark, data_dir, "lineage_events"))


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transform_runs")
