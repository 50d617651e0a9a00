"""Search and describe tables using catalog metadata, without reading the tables themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.catalog.snapshots import current_snapshots, schema_columns
from tarn.functions.values import matches_name_pattern
from tarn.operators.reads import require_rows


def list_namespaces(catalog: DataFrame, pattern: str | None = None) -> DataFrame:
    """List the namespaces of every catalog with their table and view counts, optionally filtered by name pattern."""
    tables_df = _with_name_parts(catalog)
    if pattern is not None:
        tables_df = tables_df.filter(
            matches_name_pattern(F.col("namespace_name"), pattern)
        )
    is_view = F.col("table_type").eqNullSafe("VIEW")
    return tables_df.groupBy("catalog_name", "namespace_name").agg(
        F.count_if(~is_view).alias("tables"), F.count_if(is_view).alias("views")
    )


def find_tables(
    catalog: DataFrame,
    snapshots: DataFrame,
    namespace: str | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Return tables and views whose short name matches ``pattern``, each with its current snapshot, if any.

    ``namespace`` is ``name`` or ``catalog.name``; an unknown one raises. ``pattern`` uses ``SHOW TABLES`` syntax.
    """
    tables_df = _with_name_parts(catalog)
    if namespace is not None:
        name_cols = (
            ["catalog_name", "namespace_name"]
            if "." in namespace
            else ["namespace_name"]
        )
        tables_df = require_rows(
            tables_df.filter(F.concat_ws(".", *name_cols) == namespace),
            f"namespace {namespace!r}",
        )
    history_df = _with_name_parts(snapshots)
    if pattern is not None:
        name_matches = matches_name_pattern(F.col("short_name"), pattern)
        tables_df = tables_df.filter(name_matches)
        history_df = history_df.filter(name_matches)
    return tables_df.join(current_snapshots(history_df), "table_name", "left").select(
        "table_name",
        "catalog_name",
        "namespace_name",
        "short_name",
        "table_type",
        "snapshot_id",
        "committed_at",
    )


def describe_tables(catalog: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the columns of every catalog table's current snapshot, with type, nullability and partitioning."""
    current_df = catalog.join(current_snapshots(snapshots, "schema_json"), "table_name")
    is_partition = F.coalesce(
        F.array_contains("partition_columns", F.col("column_name")), F.lit(False)
    )
    columns_df = schema_columns(
        current_df.select("table_name", "partition_columns", "schema_json")
    )
    return columns_df.withColumn("is_partition", is_partition).drop("partition_columns")


def _with_name_parts(df: DataFrame) -> DataFrame:
    """Split ``table_name`` at its first two dots, dropping rows whose name is not fully qualified."""
    parts = F.split("table_name", r"\.", 3)
    return df.filter(F.size(parts) == 3).withColumns(
        {
            "catalog_name": F.get(parts, 0),
            "namespace_name": F.get(parts, 1),
            "short_name": F.get(parts, 2),
        }
    )
