"""Reconstruct missing run records from snapshots, listener events and the lineage graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.json_text import variant_as_string, with_parsed_json
from tarn.lineage.model import RUN_NODE_PREFIX
from tarn.operators.keyed import union_all
from tarn.sources.run_feed import parse_run_feed, valid_runs
from tarn.sources.warehouse import Warehouse

RECOVERED_RUNS_TABLE = "system.ledger.recovered_runs"


def find_missing_runs(
    runs: DataFrame,
    messages: DataFrame,
    snapshots: DataFrame,
    events: DataFrame,
    changesets: DataFrame,
) -> DataFrame:
    """Return runs referenced by a commit, listener event or graph node that have no ledger row or valid message.

    The output comes from the run's latest commit, and its name, start time and inputs from its events. The status is
    the latest one in the graph, falling back to ``succeeded`` if there is a commit, ``failed`` if there is a FAIL or
    ABORT event, and ``unknown`` otherwise. All sources are combined in a single aggregation, and node properties are
    parsed only for missing runs.
    """
    commits = snapshots.selectExpr(
        "run_id", "struct(committed_at, snapshot_id, table_name) AS commit"
    )
    event_inputs = events.select(
        "run_id",
        "job_name",
        "event_time",
        "event_type",
        F.explode_outer("input_tables"),
    )
    entities = changesets.select(
        "changeset_id", F.posexplode("entities").alias("place", "entity")
    )
    run_nodes = entities.filter(
        F.col("entity.node_id").startswith(RUN_NODE_PREFIX)
    ).selectExpr(
        f"substr(entity.node_id, {len(RUN_NODE_PREFIX) + 1}) AS run_id",
        "struct(changeset_id, place, entity.props) AS node",
    )
    recorded_ids = runs.select("run_id").union(
        valid_runs(parse_run_feed(messages)).select("run_id")
    )
    missing_runs = (
        union_all(
            [commits, event_inputs.withColumnRenamed("col", "table_read"), run_nodes]
        )
        .filter("run_id <> ''")
        .groupBy("run_id")
        .agg(
            F.max("commit").alias("commit"),
            F.max("node").alias("node"),
            F.min("job_name").alias("transform_name"),
            F.min("event_time").alias("started_at"),
            F.sort_array(F.collect_set("table_read")).alias("tables_read"),
            F.bool_or(F.col("event_type").isin("FAIL", "ABORT")).alias(
                "was_seen_to_fail"
            ),
        )
        .join(recorded_ids, "run_id", "anti")
    )
    inferred_status = F.when(F.col("commit").isNotNull(), "succeeded").when(
        F.col("was_seen_to_fail"), "failed"
    )
    return with_parsed_json(
        missing_runs, "stated", F.col("node.props"), "struct<status: variant>"
    ).select(
        "run_id",
        F.col("commit").isNotNull().alias("in_snapshots"),
        F.col("started_at").isNotNull().alias("in_events"),
        F.col("node").isNotNull().alias("in_graph"),
        F.col("commit.table_name").alias("output_table"),
        F.col("commit.snapshot_id").cast("string").alias("output_snapshot_id"),
        "transform_name",
        "started_at",
        "tables_read",
        F.coalesce(
            variant_as_string(F.col("stated.status")), inferred_status, F.lit("unknown")
        ).alias("status"),
    )


def write_recovered_runs(warehouse: Warehouse, missing_runs: DataFrame) -> DataFrame:
    """Overwrite :data:`RECOVERED_RUNS_TABLE` with ``missing_runs`` and return the stored rows.

    The records are inferred, so they are stored separately from the ledger. Overwriting removes any runs that are no
    longer missing.
    """
    return warehouse.read(
        RECOVERED_RUNS_TABLE,
        str(
            warehouse.write(RECOVERED_RUNS_TABLE, missing_runs, "overwrite").snapshot_id
        ),
    )
