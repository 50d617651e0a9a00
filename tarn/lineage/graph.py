"""The persisted lineage graph, ingested from run records and from other producers' change sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest, NotFound
from tarn.functions.values import is_non_empty, list_length
from tarn.lineage.model import (
    EDGE_COLUMNS,
    RELATIONSHIPS,
    RUN_NODE_PREFIX,
    run_edges,
    run_nodes,
    with_properties,
)
from tarn.operators.keyed import join_lookup, latest_per_key
from tarn.operators.reads import require_rows
from tarn.session import cached, materialize, run_concurrently
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.warehouse import Transaction, Warehouse

# Precedence for conflicting node writes: highest change set ID, then latest run, then that run's latest correction.
_WRITE_ORDER = ("changeset_id", "place", "submitted_at", "run_id", "message_id")


def _merge_nodes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = F.max_by(
        F.struct("node_type", "props", *_WRITE_ORDER), F.struct(*_WRITE_ORDER)
    )
    merged = rows.groupBy(*keys).agg(
        latest.alias("winner"), F.sum("writes").alias("writes")
    )
    return merged.select(*keys, "winner.*", "writes")


NODES = KeyedTable("system.lineage.nodes", ("node_id",), _merge_nodes)
EDGES = KeyedTable("system.lineage.edges", EDGE_COLUMNS)
APPLIED_CHANGESETS = KeyedTable("system.lineage.applied_changesets", ("changeset_id",))
REJECTED_CHANGESETS = KeyedTable(
    "system.lineage.rejected_changesets", ("changeset_id",)
)


@dataclass(frozen=True)
class IngestReport:
    """Counts of the distinct nodes and edges written by one ingest."""

    nodes: int
    edges: int
    run_id: str | None = None
    rejected_changesets: int = 0


@dataclass(frozen=True)
class LineageGraph:
    """A lineage graph stored as a node table and an edge table in a warehouse.

    Nodes are written before edges and both are committed atomically, so readers never see a partial chain. Every
    ingest is idempotent.
    """

    warehouse: Warehouse

    def nodes(self) -> DataFrame:
        """Return each node with the last change set that wrote it (``changeset_id``) and how many did (``writes``)."""
        return NODES.read(self.warehouse).select(
            "node_id", "node_type", "props", "changeset_id", "writes"
        )

    def edges(self) -> DataFrame:
        """Return one row per source, target and relationship."""
        return EDGES.read(self.warehouse)

    def nodes_with_degrees(self) -> DataFrame:
        """Return the nodes with their out-degree (``out_links``) and in-degree (``in_links``)."""
        endpoints = self.edges().unpivot(
            [], ["source_id", "target_id"], "end", "node_id"
        )
        degrees = endpoints.groupBy("node_id").agg(
            F.count_if(F.col("end") == "source_id").alias("out_links"),
            F.count_if(F.col("end") == "target_id").alias("in_links"),
        )
        return (
            self.nodes()
            .join(degrees, "node_id", "left")
            .fillna({"out_links": 0, "in_links": 0})
        )

    def version_edges(self) -> DataFrame:
        """Return the edges from runs to the versions they consumed or produced, with transform and table names."""
        edges = self.edges()
        nodes = with_properties(self.nodes()).withColumnRenamed("node_id", "target_id")
        targets = join_lookup(edges, nodes, ["target_id"])
        transforms = targets.filter("relationship = 'executesTransform'").selectExpr(
            "source_id", "properties.name AS transform_name"
        )
        versions = targets.filter(
            "relationship IN ('consumedVersion', 'producedVersion')"
        ).selectExpr(
            "source_id",
            "relationship",
            "target_id AS version_id",
            "properties.table AS table_name",
            "properties.snapshotId AS version_text",
        )
        return transforms.join(versions, "source_id").withColumnRenamed(
            "source_id", "run_node_id"
        )

    def verify_run(self, run_id: str) -> DataFrame:
        """Verify one run's lineage chain with :func:`verify_chains`. Fails if the run is not in the graph."""
        return verify_chains(self.nodes(), self.edges(), f"{RUN_NODE_PREFIX}{run_id}")

    def ingest_runs(self, runs: DataFrame) -> IngestReport:
        """Upsert the lineage chains of the given runs. Raises ``InvalidRequest`` if the batch is empty."""
        with self.warehouse.transaction() as transaction:
            report = stage_runs(transaction, runs)
            if not report.nodes:
                raise InvalidRequest("there are no nodes to ingest")
        return report

    def ingest_run(self, runs: DataFrame, run_id: str) -> IngestReport:
        """Look up one run in the full ledger and upsert its lineage chain. Raises ``NotFound`` for an unknown ID."""
        with cached(runs.filter(F.col("run_id") == run_id)) as run:
            if run.isEmpty():
                raise NotFound(f"unknown run {run_id!r}")
            return replace(self.ingest_runs(run), run_id=run_id)

    def apply_changesets(self, changesets: DataFrame) -> IngestReport:
        """Apply each change set atomically, with the same result as applying them in order of their unique IDs.

        An entity fully overwrites the node with the same ID. Change sets with no entities, or with a blank ID, type or
        relationship, are quarantined. Previously applied change sets are skipped.
        """
        with self.warehouse.transaction() as transaction:
            applied = APPLIED_CHANGESETS.nearby(transaction, changesets)

            def get_accepted() -> DataFrame:
                return changesets.filter(_changeset_rejection_reason().isNull()).join(
                    applied, "changeset_id", "anti"
                )

            invalid = changesets.withColumn(
                "problem", _changeset_rejection_reason()
            ).filter("problem IS NOT NULL")
            writes = [
                partial(_stage_changesets, transaction, get_accepted()),
                partial(REJECTED_CHANGESETS.upsert, transaction, invalid, merged=True),
                partial(
                    APPLIED_CHANGESETS.upsert,
                    transaction,
                    get_accepted().select("changeset_id"),
                    merged=True,
                ),
            ]
            report, rejected_count, _ = run_concurrently(self.warehouse.spark, writes)
        return replace(report, rejected_changesets=rejected_count)


def stage_runs(transaction: Transaction, runs: DataFrame) -> IngestReport:
    """Upsert the nodes and then the edges of the given runs within an open transaction."""
    nodes = run_nodes(runs).selectExpr(
        "node_id",
        "node_type",
        "props",
        "bigint(NULL) AS changeset_id",
        "int(NULL) AS place",
        "submitted_at",
        "run_id",
        "message_id" if "message_id" in runs.columns else "bigint(NULL) AS message_id",
        "0L AS writes",
    )
    return IngestReport(
        NODES.upsert(transaction, nodes),
        EDGES.upsert(transaction, run_edges(runs), merged=True),
    )


def with_endpoint_types(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``source_type`` and ``target_type``, which are null when the endpoint has no matching node."""
    for endpoint in ("source", "target"):
        node_types = nodes.selectExpr(
            f"node_id AS {endpoint}_id", f"node_type AS {endpoint}_type"
        )
        edges = join_lookup(edges, node_types, [f"{endpoint}_id"], "left")
    return edges


def find_invalid_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edges that violate the graph schema, with their first failed check (``problem``) and endpoint types."""
    rules = F.create_map(
        *(
            F.lit(item)
            for name, types in RELATIONSHIPS.items()
            for item in (name, list(types))
        )
    )
    expected_types = F.try_element_at(rules, F.col("relationship"))
    problem = (
        F.when(expected_types.isNull(), "unknown_relationship")
        .when(F.col("source_type").isNull(), "missing_source")
        .when(F.col("target_type").isNull(), "missing_target")
        .when(F.col("source_type") != expected_types[0], "wrong_source_type")
        .when(F.col("target_type") != expected_types[1], "wrong_target_type")
    )
    checked = with_endpoint_types(edges, nodes).select(
        *EDGE_COLUMNS, problem.alias("problem"), "source_type", "target_type"
    )
    return checked.dropna(subset=["problem"])


def verify_chains(
    nodes: DataFrame, edges: DataFrame, run_node_id: str | None = None
) -> DataFrame:
    """Return the linked transform, application and version counts for every run node, or only for ``run_node_id``.

    ``broken_links`` counts version edges whose target is missing or has the wrong type. ``is_complete`` is true when
    there are none and both the transform and the application are found. ``edges`` must be deduplicated. Fails if
    ``run_node_id`` does not identify a run node.
    """
    runs = nodes.filter("node_type = 'TransformRun'").select("node_id")
    if run_node_id is not None:
        runs = require_rows(
            runs.filter(F.col("node_id") == run_node_id), f"run node {run_node_id!r}"
        )
        is_incident_edge = F.lit(run_node_id).isin(
            F.col("source_id"), F.col("target_id")
        )
        edges = edges.filter(is_incident_edge | (F.col("relationship") == "hasJob"))
    typed_edges = materialize(
        with_endpoint_types(
            edges.filter(F.col("relationship").isin(*RELATIONSHIPS)), nodes
        )
    )

    def is_valid_edge(relationship: str) -> Column:
        source_type, target_type = RELATIONSHIPS[relationship]
        types_match = (F.col("source_type") == source_type) & (
            F.col("target_type") == target_type
        )
        return (F.col("relationship") == relationship) & types_match

    is_broken = "relationship IN ('producedVersion', 'consumedVersion') AND NOT target_type <=> 'DatasetVersion'"
    outgoing = typed_edges.groupBy(F.col("source_id").alias("node_id")).agg(
        F.min(F.when(is_valid_edge("executesTransform"), F.col("target_id"))).alias(
            "transform_id"
        ),
        F.count_if(is_valid_edge("producedVersion")).alias("produced"),
        F.count_if(is_valid_edge("consumedVersion")).alias("consumed"),
        F.count_if(F.expr(is_broken)).alias("broken_links"),
    )
    owners = (
        typed_edges.filter(is_valid_edge("hasJob"))
        .groupBy("target_id")
        .agg(F.min("source_id"))
        .toDF("source_id", "owner_id")
    )
    incoming = join_lookup(
        typed_edges.filter(is_valid_edge("runs")), owners, ["source_id"]
    )
    incoming = incoming.groupBy(F.col("target_id").alias("node_id")).agg(
        F.min("owner_id").alias("application_id")
    )
    chains = (
        runs.join(outgoing, "node_id", "left")
        .join(incoming, "node_id", "left")
        .fillna(0)
    )
    return chains.selectExpr(
        "node_id",
        "transform_id",
        "application_id",
        "produced",
        "consumed",
        "broken_links",
        "transform_id IS NOT NULL AND application_id IS NOT NULL AND broken_links = 0 AS is_complete",
    )


def changesets_to_graph(changesets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Extract node types and edges from change sets, skipping blank entries instead of rejecting their change set."""
    entities = changesets.select(
        "changeset_id", F.posexplode("entities").alias("place", "entity")
    )
    entities = entities.select(
        "changeset_id", "place", "entity.node_id", "entity.node_type"
    )
    valid_entities = entities.filter(is_non_empty(F.col("node_id"), F.col("node_type")))
    nodes = latest_per_key(
        valid_entities, ["node_id"], ["changeset_id", "place"]
    ).select("node_id", "node_type")
    edges = (
        changesets.select(F.inline("links"))
        .filter(is_non_empty(*map(F.col, EDGE_COLUMNS)))
        .distinct()
    )
    return materialize(nodes), edges


def _stage_changesets(transaction: Transaction, accepted: DataFrame) -> IngestReport:
    node_count = NODES.upsert(transaction, _changeset_nodes(accepted))
    return IngestReport(
        node_count, EDGES.upsert(transaction, accepted.select(F.inline("links")))
    )


def _changeset_rejection_reason() -> Column:
    return (
        F.when(list_length(F.col("entities")) == 0, "no_entities")
        .when(
            F.exists(
                "entities",
                lambda entity: ~is_non_empty(entity["node_id"], entity["node_type"]),
            ),
            "bad_entity",
        )
        .when(
            F.exists(
                "links",
                lambda link: ~is_non_empty(*(link[name] for name in EDGE_COLUMNS)),
            ),
            "bad_link",
        )
    )


def _changeset_nodes(changesets: DataFrame) -> DataFrame:
    """Return one row per change set and node, keeping the node's last occurrence in ``entities``."""
    entities = changesets.select(
        "changeset_id",
        "submitted_at",
        F.posexplode("entities").alias("place", "entity"),
    )
    entities = entities.select("changeset_id", "submitted_at", "place", "entity.*")
    deduplicated = latest_per_key(entities, ["changeset_id", "node_id"], ["place"])
    return deduplicated.selectExpr(
        "*", "string(NULL) AS run_id", "bigint(NULL) AS message_id", "1L AS writes"
    )
