"""Expose the versioned tables in a data directory as a warehouse."""

from __future__ import annotations

import json
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.catalog.snapshots import with_row_counts
from tarn.session import materialize, new_scratch_dir
from tarn.sources.tables import ParquetFolder, read_table
from tarn.sources.warehouse import ImportedTables, Warehouse

READINGS_TABLE = "lake.core.sensor_readings"
REGISTRY_TABLE = "lake.core.sensor_registry"

# Historical reports are pinned to the last commits before this timestamp.
REPORTING_CUTOFF = datetime(2025, 4, 10)

# Maps each versioned table to its backing Parquet table. Tables not listed share output_rows.
ROW_STORES = {READINGS_TABLE: "sensor_readings", REGISTRY_TABLE: "sensor_registry"}
SHARED_ROW_STORE = "output_rows"


def read_stored_rows(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the stored rows of all versioned tables, as one DataFrame per row store."""
    return [
        read_table(spark, data_dir, store)
        for store in (SHARED_ROW_STORE, *ROW_STORES.values())
    ]


def platform_tables(spark: SparkSession, data_dir: str) -> ImportedTables:
    """Load the snapshot history from ``table_snapshots`` along with its backing data."""
    read = cache(ParquetFolder(spark, data_dir).read)
    return ImportedTables(
        read("table_snapshots"),
        lambda table: read(ROW_STORES.get(table, SHARED_ROW_STORE)),
    )


def runnable_tables(spark: SparkSession, data_dir: str) -> ImportedTables:
    """Load the same history as :func:`platform_tables`, plus ``source_rows``, optimized for thousands of runs.

    The shared stores hold only three columns per table, so those become the table's schema. They are materialized once,
    clustered by snapshot ID, so a run scans little more than its own inputs. Precomputed row counts let it skip empty
    snapshots.
    """
    read = cache(ParquetFolder(spark, data_dir).read)
    shared_rows = read(SHARED_ROW_STORE).unionByName(read("source_rows"))
    shared_rows = materialize(
        shared_rows.repartitionByRange("snapshot_id", "row_id").sortWithinPartitions(
            "snapshot_id"
        )
    )
    shared_schema_json = json.dumps(
        [
            {"name": name, "type": dtype}
            for name, dtype in shared_rows.drop("snapshot_id").dtypes
        ]
    )
    schema = F.when(
        F.col("table_name").isin(*ROW_STORES), F.col("schema_json")
    ).otherwise(shared_schema_json)
    stores = {table: read(store) for table, store in ROW_STORES.items()}
    snapshots = with_row_counts(
        read("table_snapshots").withColumn("schema_json", schema),
        [shared_rows, *stores.values()],
    )
    return ImportedTables(
        materialize(snapshots), lambda table: stores.get(table, shared_rows)
    )


def open_read_only_lake(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open a read-only warehouse over all versions of the platform tables."""
    return Warehouse(spark, imported=platform_tables(spark, data_dir))


def open_writable_lake(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> Warehouse:
    """Open a warehouse that reads the platform tables in place and writes new snapshots to ``warehouse_dir``."""
    return open_warehouse(spark, warehouse_dir, platform_tables(spark, data_dir))


def open_warehouse(
    spark: SparkSession,
    warehouse_dir: str | None = None,
    imported: ImportedTables | None = None,
) -> Warehouse:
    """Open the warehouse in ``warehouse_dir``, defaulting to a new one in the shared scratch directory."""
    return Warehouse(
        spark, warehouse_dir or new_scratch_dir(spark, "warehouse"), imported
    )
