"""The lineage graph schema and the mapping from ledger rows to nodes and edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.values import is_non_empty

# Maps each relationship to its (source, target) node types.
RELATIONSHIPS = {
    "hasJob": ("SparkApplication", "SparkJob"),
    "runs": ("SparkJob", "TransformRun"),
    "executesTransform": ("TransformRun", "Transform"),
    "producedVersion": ("TransformRun", "DatasetVersion"),
    "consumedVersion": ("TransformRun", "DatasetVersion"),
}
RUN_NODE_PREFIX = "spark:TransformRun:"
EDGE_COLUMNS = ("source_id", "target_id", "relationship")

# Schema of a node's JSON properties. All fields are optional.
NODE_PROPERTIES = """
    name string, externalToolId string, remoteUrl string, kind string, status string, error string, rowCount bigint,
    submittedAt string, completedAt string, rerunOf string, `table` string, snapshotId string"""

_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"}


def node_id(node_type: str, key: Column) -> Column:
    """Build a node ID of the form ``spark:<type>:<key>``."""
    return F.concat(F.lit(f"spark:{node_type}:"), key)


def parse_endpoint(remote_url: Column) -> Column:
    """Extract ``host:port`` from an ``sc://`` URL, dropping its path and options. Return other URLs unchanged."""
    authority = F.substring_index(F.substring_index(remote_url, "/", 3), "/", -1)
    return F.when(remote_url.startswith("sc://"), authority).otherwise(remote_url)


def run_versions(runs: DataFrame) -> DataFrame:
    """Return one row per run and dataset version, adding ``relationship``, ``table_name`` and ``version_text``.

    Unknown output snapshots and unpinned inputs have no version and are excluded.
    """
    output = "struct(output_table AS table_name, output_snapshot_id AS as_of_version)"
    all_versions = f"concat(array({output}), coalesce(inputs, array()))"
    versions = runs.selectExpr("*", f"posexplode({all_versions}) AS (place, version)")
    return versions.selectExpr(
        *runs.columns,
        "if(place = 0, 'producedVersion', 'consumedVersion') AS relationship",
        "version.table_name",
        "version.as_of_version AS version_text",
    ).filter(is_non_empty(F.col("table_name"), F.col("version_text")))


def run_edges(runs: DataFrame) -> DataFrame:
    """Return the distinct edges of all runs, including failed runs."""

    def build_edge(source: Column, target: Column, relationship: str) -> Column:
        return F.struct(
            source.alias("source_id"),
            target.alias("target_id"),
            F.lit(relationship).alias("relationship"),
        )

    job = node_id("SparkJob", F.col("run_id"))
    run = node_id("TransformRun", F.col("run_id"))
    chain = F.array(
        build_edge(
            node_id("SparkApplication", parse_endpoint(F.col("remote_url"))),
            job,
            "hasJob",
        ),
        build_edge(job, run, "runs"),
        build_edge(
            run, node_id("Transform", F.col("transform_name")), "executesTransform"
        ),
    )
    version_edges = run_versions(runs).select(
        run, node_id("DatasetVersion", _version_key()), "relationship"
    )
    return runs.select(F.inline(chain)).union(version_edges).distinct()


def run_nodes(runs: DataFrame) -> DataFrame:
    """Return one row per run and node, with ``node_id``, ``node_type``, ``props`` and the run's columns."""
    run_id, remote_url, transform, kind = map(
        F.col, ("run_id", "remote_url", "transform_name", "kind")
    )
    chain = F.array(
        _node_struct(
            "SparkApplication",
            parse_endpoint(remote_url),
            remote_url,
            externalToolId=remote_url,
            remoteUrl=remote_url,
        ),
        _node_struct(
            "SparkJob", run_id, F.concat(F.lit("job for run "), run_id), kind=kind
        ),
        _node_struct("Transform", transform, transform, kind=kind),
        _node_struct(
            "TransformRun",
            run_id,
            F.concat(F.lit("run "), run_id),
            status=F.col("status"),
            error=F.col("error_text"),
            rowCount=F.col("row_count"),
            submittedAt=F.col("submitted_at"),
            completedAt=F.col("completed_at"),
            rerunOf=F.col("rerun_of"),
        ),
    )
    table = F.col("table_name")
    snapshot = F.col("version_text")
    name = F.concat(table, F.lit("@"), snapshot)
    version = _node_struct(
        "DatasetVersion", _version_key(), name, table=table, snapshotId=snapshot
    )
    nodes = runs.select(F.explode(chain).alias("node"), "*").union(
        run_versions(runs).select(version, *runs.columns)
    )
    return nodes.select("node.*", *runs.columns)


def with_properties(nodes: DataFrame) -> DataFrame:
    """Parse each node's JSON ``props`` into a ``properties`` struct column."""
    return nodes.withColumn(
        "properties", F.explode(F.array(F.from_json("props", NODE_PROPERTIES)))
    )


def _version_key() -> Column:
    return F.concat("table_name", F.lit("."), "version_text")


def _node_struct(
    node_type: str, key: Column, name: Column, **properties: Column
) -> Column:
    fields = {"name": name, "externalToolId": key, **properties}
    props = F.to_json(
        F.struct(*(value.alias(field) for field, value in fields.items())),
        _JSON_TIMESTAMP_OPTIONS,
    )
    return F.struct(
        node_id(node_type, key).alias("node_id"),
        F.lit(node_type).alias("node_type"),
        props.alias("props"),
    )
