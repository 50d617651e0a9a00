"""Jobs for exploring unversioned tables and the catalog: row-limited queries, counts, summaries and profiling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarn.catalog import profiles, search
from tarn.operators import reads, summaries
from tarn.sources.tables import ParquetFolder

SHARED_TABLES = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)


def query_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 unfulfilled orders since 1997, sorted by priority and then by descending total price."""
    return reads.query_table(
        ParquetFolder(spark, data_dir),
        "orders",
        columns=["o_orderkey", "o_custkey", "o_totalprice"],
        where="o_orderstatus <> 'F' AND o_orderdate >= TIMESTAMP_NTZ '1997-01-01'",
        order_by=["o_orderpriority", "-o_totalprice", "o_orderkey"],
    ).annotated()


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact line item counts by filter: all, returned, discounted in 1998, and negative quantity."""
    filters = {
        "all": None,
        "returned": "l_returnflag = 'R'",
        "discounted_1998": "l_discount > 0.05 AND year(l_shipdate) = 1998",
        "negative_quantity": "l_quantity < 0",
    }
    return reads.count_by_filter(ParquetFolder(spark, data_dir), "lineitem", filters)


def summarize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default statistics, with exact quartiles, for each numeric and string column of ``lineitem``."""
    return summaries.summarize_table(ParquetFolder(spark, data_dir), "lineitem")


def summarize_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate tail percentiles and distinct counts for ``lineitem`` in a single scan."""
    summary = summaries.summarize_table(
        ParquetFolder(spark, data_dir),
        "lineitem",
        columns=["l_orderkey", "l_partkey", "l_quantity", "l_extendedprice"],
        statistics=["count", "distinct", "1%", "50%", "99%", "99.9%"],
        exact=False,
    )
    return summary.selectExpr("column_name", "statistic", "num_value AS estimate")


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the shared tables: type, nulls, numeric range and approximate distinct count."""
    return profiles.profile_tables(ParquetFolder(spark, data_dir), SHARED_TABLES)


def list_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """List catalog namespaces with their table and view counts."""
    return search.list_namespaces(ParquetFolder(spark, data_dir).read("catalog_tables"))


def find_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily, raw and sensor tables across all namespaces, with their current snapshots."""
    read = ParquetFolder(spark, data_dir).read
    return search.find_tables(
        read("catalog_tables"),
        read("table_snapshots"),
        pattern="*daily*|raw_*|sensor_*",
    )


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the current schema of each catalog table: columns, types, nullability and partitioning."""
    read = ParquetFolder(spark, data_dir).read
    return search.describe_tables(read("catalog_tables"), read("table_snapshots"))
