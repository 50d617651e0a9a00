"""Ingestion, reporting and audit jobs for the run ledger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tarn.plans.lake import open_warehouse
from tarn.sources.tables import read_table
from tarn.transforms import audits, history, ledger, recovery, upkeep

logger = logging.getLogger(__name__)


def list_transform_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recently completed runs, with the total run count."""
    return ledger.list_runs(_read_runs(spark, data_dir))


def ledger_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge the raw run feed into a stored copy of the ledger and return the result."""
    warehouse = open_warehouse(spark, warehouse_dir)
    logger.info(
        "imported %d runs", ledger.import_runs(warehouse, _read_runs(spark, data_dir))
    )
    logger.info(
        "loaded the run feed: %s",
        ledger.ingest_feed(warehouse, read_table(spark, data_dir, "run_feed")),
    )
    return ledger.LEDGER.read(warehouse).selectExpr(
        "run_id",
        "if(message_id IS NULL, 'ledger', 'feed') AS origin",
        "transform_name",
        "kind",
        "status",
        "error_text",
        "output_table",
        "output_snapshot_id",
        "row_count",
        "submitted_at",
        "completed_at",
        "rerun_of",
        "coalesce(array_size(inputs), 0) AS input_count",
    )


def recover_lost_runs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconstruct and store runs that other sources reference but that are missing from both the ledger and the feed."""
    sources = (
        "transform_runs",
        "run_feed",
        "table_snapshots",
        "lineage_events",
        "graph_changesets",
    )
    missing_runs = recovery.find_missing_runs(
        *(read_table(spark, data_dir, table) for table in sources)
    )
    return recovery.write_recovered_runs(
        open_warehouse(spark, warehouse_dir), missing_runs
    )


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, failures, reruns, row counts, duration and last success per transform."""
    return history.run_stats(_read_runs(spark, data_dir))


def failure_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by normalized error message."""
    return history.failure_signatures(_read_runs(spark, data_dir))


def transform_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the revisions of each transform's definition, with their active periods and run outcomes."""
    return history.revisions(_read_runs(spark, data_dir))


def concurrent_writers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of concurrent runs that targeted the same output table."""
    return history.concurrent_writers(_read_runs(spark, data_dir))


def rerun_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each run to the root of its rerun chain and report whether any run with that root succeeded."""
    return history.rerun_chains(_read_runs(spark, data_dir))


def unpinned_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inputs with no pinned version and infer which snapshot was most likely read."""
    return audits.unpinned_reads(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "table_snapshots")
    )


def stale_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that read a stale version when a newer one was already committed."""
    return audits.stale_pins(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "table_snapshots")
    )


def outdated_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale output tables and the inputs that have changed since their last run."""
    return upkeep.find_stale_outputs(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "table_snapshots")
    )


def misattributed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs whose recorded output snapshot is missing, unknown or committed by another writer."""
    return audits.misattributed_snapshots(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "table_snapshots")
    )


def rerun_verify_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each recorded rerun matches its original run's pinned versions and output rows."""
    return audits.verify_reruns(
        _read_runs(spark, data_dir), read_table(spark, data_dir, "output_rows")
    )


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transform_runs")
