"""Table-level lineage: a successful run adds an edge from each input table, pinned or not, to its output table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.graphs import (
    connected_components,
    dependency_levels,
    reachability_stats,
)
from tarn.operators.keyed import join_lookup, hint_shuffle_join
from tarn.session import materialize, run_concurrently


def table_graph(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the tables (``table_name``) that successful runs read or write, and their edges, excluding self-loops."""
    successful_runs = runs.filter("status = 'succeeded'")
    edges = successful_runs.select(
        F.explode_outer("inputs.table_name").alias("read"), "output_table"
    )
    edges = materialize(
        edges.selectExpr(
            "nullif(read, '') AS source", "nullif(output_table, '') AS target"
        ).distinct()
    )
    tables = (
        edges.select(F.explode(F.array("source", "target")).alias("table_name"))
        .dropna()
        .distinct()
    )
    return tables, edges.filter("source <> target")


def table_impact(runs: DataFrame) -> DataFrame:
    """Return each table's downstream table counts, the hops to the farthest one, and whether it is on a cycle."""
    tables, edges = table_graph(runs)
    out_degrees = edges.groupBy(F.col("source").alias("table_name")).agg(
        F.count("*").alias("direct_tables")
    )
    stats = reachability_stats(edges).toDF(
        "table_name", "downstream_tables", "farthest_hops", "on_cycle"
    )
    return (
        tables.join(out_degrees, "table_name", "left")
        .join(stats, "table_name", "left")
        .fillna(0)
        .fillna(False)
    )


def rebuild_order(runs: DataFrame) -> DataFrame:
    """Group tables by connected component and assign each the topological level (``wave``) at which to rebuild it.

    All of a table's inputs are in earlier waves. ``wave`` is null for tables on or downstream of a cycle.
    """
    tables, edges = table_graph(runs)
    traversals = [
        partial(dependency_levels, edges),
        partial(connected_components, edges),
    ]
    levels, components = run_concurrently(runs.sparkSession, traversals)
    levels = levels.selectExpr("node AS table_name", "level", "true AS is_derived")
    schedule = (
        tables.join(hint_shuffle_join(levels), "table_name", "left")
        .join(
            hint_shuffle_join(components.withColumnRenamed("node", "table_name")),
            "table_name",
            "left",
        )
        .selectExpr(
            "table_name",
            "if(is_derived, level, 0) AS wave",
            "coalesce(component, table_name) AS group_name",
        )
    )
    sizes = components.groupBy(F.col("component").alias("group_name")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    return join_lookup(
        schedule, hint_shuffle_join(sizes), ["group_name"], "left"
    ).fillna({"group_size": 1})
