from __future__ import annotations

import json

import pytest

from tarn.errors import InvalidRequest, NotFound
from tarn.lineage import graph as graph_module
from tarn.lineage.graph import (
    REJECTED_CHANGESETS,
    IngestReport,
    LineageGraph,
    find_invalid_edges,
    changesets_to_graph,
)
from tarn.lineage.model import run_edges
from tarn.lineage.tables import rebuild_order, table_impact
from tests.builders import at, run, table, collect_sorted_tuples


@pytest.fixture
def graph(warehouse):
    return LineageGraph(warehouse)


def make_changeset(changeset_id, entities, links=None):
    return {
        "changeset_id": changeset_id,
        "submitted_at": at(-changeset_id),
        "entities": entities
        and [
            dict(zip(("node_id", "node_type", "props"), entity)) for entity in entities
        ],
        "links": links
        and [
            dict(zip(("source_id", "target_id", "relationship"), link))
            for link in links
        ],
    }


def test_ingest_run_builds_lineage_from_application_to_dataset_versions(spark, graph):
    target_run = run(
        "r", reads=[("in", "111")] * 2, output_snapshot_id="555", row_count=3
    )
    runs_df = table(spark, "transform_runs", target_run, run("other"))
    for _ in range(2):
        assert graph.ingest_run(runs_df, "r") == IngestReport(
            nodes=6, edges=5, run_id="r"
        )
    assert collect_sorted_tuples(graph.edges()) == [
        ("spark:SparkApplication:gateway.test:15002", "spark:SparkJob:r", "hasJob"),
        ("spark:SparkJob:r", "spark:TransformRun:r", "runs"),
        ("spark:TransformRun:r", "spark:DatasetVersion:in.111", "consumedVersion"),
        ("spark:TransformRun:r", "spark:DatasetVersion:out.555", "producedVersion"),
        ("spark:TransformRun:r", "spark:Transform:daily", "executesTransform"),
    ]
    props = {
        node_id: json.loads(props_json)
        for node_id, props_json in collect_sorted_tuples(
            graph.nodes(), "node_id", "props"
        )
    }
    expected_version_props = {
        "name": "in@111",
        "externalToolId": "in.111",
        "table": "in",
        "snapshotId": "111",
    }
    assert (
        len(props) == 6
        and props["spark:DatasetVersion:in.111"] == expected_version_props
    )
    assert (
        props["spark:TransformRun:r"]["completedAt"]
        == "2025-03-09T00:01:00.000000+00:00"
    )
    assert collect_sorted_tuples(find_invalid_edges(graph.nodes(), graph.edges())) == []


def test_unpinned_inputs_and_unknown_outputs_produce_no_version_edges(spark):
    failed_run = run(
        "r",
        reads=[("in", None), ("in", ""), ("", "1"), None],
        status="failed",
        remote_url="host:1/path",
    )
    edges = collect_sorted_tuples(
        run_edges(table(spark, "transform_runs", failed_run)),
        "relationship",
        "source_id",
    )
    assert [relationship for relationship, _ in edges] == [
        "executesTransform",
        "hasJob",
        "runs",
    ]
    assert edges[1][1] == "spark:SparkApplication:host:1/path"


def test_shared_node_uses_latest_run_regardless_of_ingest_order(spark, graph):
    graph.ingest_runs(table(spark, "transform_runs", run("a", 9, kind="pyspark")))
    graph.ingest_runs(table(spark, "transform_runs", run("b", 1)))
    [(props,)] = collect_sorted_tuples(
        graph.nodes().filter("node_type = 'Transform'"), "props"
    )
    assert json.loads(props)["kind"] == "pyspark"


def test_ingest_raises_for_empty_input_or_unknown_run(spark, graph):
    with pytest.raises(InvalidRequest):
        graph.ingest_runs(table(spark, "transform_runs"))
    with pytest.raises(NotFound):
        graph.ingest_run(table(spark, "transform_runs", run("r")), "other")


def test_interrupt_between_node_and_edge_writes_leaves_no_partial_chain(
    spark, graph, monkeypatch
):
    def raise_interrupt(_):
        raise KeyboardInterrupt

    graph.ingest_runs(table(spark, "transform_runs", run("a")))
    new_runs_df = table(spark, "transform_runs", run("b"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(graph_module, "run_edges", raise_interrupt)
        graph.ingest_runs(new_runs_df)
    assert (graph.nodes().count(), graph.edges().count()) == (4, 3)
    graph.ingest_runs(new_runs_df)
    assert (graph.nodes().count(), graph.edges().count()) == (6, 6)


def test_changesets_apply_atomically_and_idempotently_in_id_order(spark, graph):
    changesets = [
        make_changeset(
            5, [("a", "First", "{}"), ("a", "Last", None)], [("a", "nowhere", "knows")]
        ),
        make_changeset(
            1,
            [("a", "Old", "{ }"), ("b", "B", "not json")],
            [("a", "b", "knows"), ("a", "b", "knows")],
        ),
        make_changeset(6, []),
        make_changeset(7, [("a", "Rejected", None), ("", "Blank", None)]),
        make_changeset(8, [("c", "Rejected", None)], [("c", None, "knows")]),
    ]
    reports = [
        graph.apply_changesets(table(spark, "graph_changesets", *batch))
        for batch in (changesets[:1], changesets, changesets)
    ]
    assert [(report.nodes, report.edges) for report in reports] == [
        (1, 1),
        (2, 1),
        (0, 0),
    ]
    assert collect_sorted_tuples(graph.nodes_with_degrees()) == [
        ("a", "Last", None, 5, 2, 2, 0),
        ("b", "B", "not json", 1, 1, 0, 1),
    ]
    rejected = collect_sorted_tuples(
        REJECTED_CHANGESETS.read(graph.warehouse), "changeset_id", "problem"
    )
    assert rejected == [(6, "no_entities"), (7, "bad_entity"), (8, "bad_link")]


def test_find_invalid_edges_reports_first_validation_error_per_edge(spark):
    nodes = [
        ("job", "Transform", None),
        ("job", "SparkJob", None),
        ("run", "TransformRun", None),
        ("run", "", None),
    ]
    problem_by_edge = {
        ("job", "run", "runs"): None,
        ("job", "", "runs"): None,
        ("gone", "run", "Runs"): "unknown_relationship",
        ("gone", "gone", "runs"): "missing_source",
        ("run", "gone", "runs"): "missing_target",
        ("run", "job", "runs"): "wrong_source_type",
        ("job", "job", "runs"): "wrong_target_type",
    }
    invalid_df = find_invalid_edges(
        *changesets_to_graph(
            table(spark, "graph_changesets", make_changeset(1, nodes, problem_by_edge))
        )
    )
    assert {row[:3]: row.problem for row in invalid_df.collect()} == {
        edge: problem for edge, problem in problem_by_edge.items() if problem
    }


def test_table_impact_and_rebuild_order_handle_cycles(spark):
    inputs_by_table = {
        "b": "a",
        "c": "ab",
        "x": "y",
        "y": "x",
        "z": "y",
        "s": "s",
        "alone": "",
    }
    records = [
        run(
            name,
            reads=[(source, None) for source in inputs_by_table[name]],
            output_table=name,
        )
        for name in inputs_by_table
    ]
    runs_df = table(
        spark,
        "transform_runs",
        *records,
        run("no", reads=[("c", None)], output_table="x", status="failed"),
    )
    assert collect_sorted_tuples(
        table_impact(runs_df).filter("downstream_tables > 0")
    ) == [
        ("a", 2, 2, 1, False),
        ("b", 1, 1, 1, False),
        ("x", 1, 2, 2, True),
        ("y", 2, 2, 1, True),
    ]
    assert collect_sorted_tuples(rebuild_order(runs_df)) == [
        ("a", 0, "a", 3),
        ("alone", 0, "alone", 1),
        ("b", 1, "a", 3),
        ("c", 2, "a", 3),
        ("s", 0, "s", 1),
        ("x", None, "x", 3),
        ("y", None, "x", 3),
        ("z", None, "x", 3),
    ]


def test_verify_run_reports_complete_lineage_and_raises_for_unknown_run(spark, graph):
    runs = [run("a", reads=[("t", "1"), ("u", "2")], output_snapshot_id="3"), run("b")]
    graph.ingest_runs(table(spark, "transform_runs", *runs))
    assert collect_sorted_tuples(
        graph.verify_run("a"), "produced", "consumed", "broken_links", "is_complete"
    ) == [(1, 2, 0, True)]
    with pytest.raises(NotFound):
        graph.verify_run("c")
