"""Table maintenance reports: stale outputs and snapshots eligible for expiration."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.catalog.snapshots import current_snapshots
from tarn.functions.times import timestamp_literal
from tarn.operators.graphs import find_chain_members
from tarn.operators.keyed import join_lookup, latest_per_key, union_all
from tarn.sources.snapshot_log import inheritance_links
from tarn.transforms.ledger import explode_run_inputs


def find_stale_outputs(runs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row per output table and input that has changed since the table's last successful run read it.

    A pinned input has changed if its pinned version is not the current snapshot. An unpinned input (null
    ``read_version``) has changed if it had a commit after the run was submitted. Self-references and inputs without
    snapshots are ignored.
    """
    run_columns = ["output_table", "transform_name", "run_id", "submitted_at"]
    successful_runs = runs.filter("status = 'succeeded'").select(*run_columns, "inputs")
    reads = (
        explode_run_inputs(
            latest_per_key(
                successful_runs, ["output_table"], ["submitted_at", "run_id"]
            ),
            *run_columns,
        )
        .filter("table_name <> output_table")
        .selectExpr(
            *run_columns, "table_name", "nullif(as_of_version, '') AS read_version"
        )
        .distinct()
    )
    return (
        join_lookup(reads, current_snapshots(snapshots), ["table_name"])
        .filter(
            "coalesce(read_version <> string(snapshot_id), committed_at > submitted_at)"
        )
        .selectExpr(
            *run_columns,
            "table_name AS input_table",
            "read_version",
            "snapshot_id AS current_snapshot_id",
            "committed_at AS current_since",
        )
    )


def find_expirable_snapshots(
    snapshots: DataFrame, pin_sources: Iterable[DataFrame], keep_since: datetime
) -> DataFrame:
    """Return the rows of ``snapshots`` that can be expired without breaking a retained version. Nothing is deleted.

    A version is retained if it is current, was committed at or after ``keep_since``, or is pinned in the ``inputs`` of
    any of the ``pin_sources``, such as the ledger and the manifest queue. Snapshots it inherits from are also retained.
    """
    pins = union_all(explode_run_inputs(source) for source in pin_sources).distinct()
    versions = snapshots.selectExpr(
        "table_name", "string(snapshot_id) AS as_of_version", "snapshot_id"
    )
    retained_versions = [
        current_snapshots(snapshots),
        snapshots.filter(F.col("committed_at") >= timestamp_literal(keep_since)),
        versions.join(pins, ["table_name", "as_of_version"], "semi"),
    ]
    start_nodes = union_all(
        df.selectExpr("snapshot_id AS node") for df in retained_versions
    )
    reachable_nodes = find_chain_members(inheritance_links(snapshots), start_nodes)
    return snapshots.join(
        reachable_nodes.withColumnRenamed("node", "snapshot_id"), "snapshot_id", "anti"
    )
