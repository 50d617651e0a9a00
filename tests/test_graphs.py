"""Tests for graph traversals against pure Python reference implementations."""

from __future__ import annotations

import math
import random

import pytest

from tarn import session
from tarn.lineage.tables import rebuild_order
from tarn.operators import graphs
from tests.builders import frame, get_physical_plan, run, table, collect_sorted_tuples


def make_random_edges(seed, num_nodes, num_edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(num_edges)
    ]


def make_shuffled_path(num_nodes):
    nodes = random.Random(4).sample(range(num_nodes), num_nodes)
    return list(zip(nodes, nodes[1:]))


GRAPHS = {
    "empty": [],
    "sparse with cycles": make_random_edges(1, 40, 50) + [(41, 41), (42, 43), (43, 42)],
    "dense and acyclic": [
        (min(edge), max(edge))
        for edge in make_random_edges(2, 25, 90)
        if edge[0] != edge[1]
    ],
    "hub with a tail": [
        edge for spoke in range(1, 15) for edge in ((0, spoke), (spoke, 0))
    ]
    + [(14, 20), (20, 21)],
    "long path": make_shuffled_path(32),
}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the row count of each intermediate table that the traversals materialize."""
    row_counts = []

    def materialize_and_count(df, **metrics):
        materialized_df, observed_metrics = session.materialize_observed(df, **metrics)
        row_counts.append(observed_metrics["rows"])
        return materialized_df, observed_metrics

    monkeypatch.setattr(graphs, "materialize_observed", materialize_and_count)
    monkeypatch.setattr(graphs, "materialize", lambda df: materialize_and_count(df)[0])
    return row_counts


def make_edges_df(spark, edges):
    return frame(spark, "source int, target int", edges)


def compute_hop_distances(edges, start):
    """Return the minimum hop count to each node reachable from `start` over at least one edge."""
    distances, frontier, hops = {}, {start}, 0
    while (
        frontier := {target for source, target in edges if source in frontier}
        - distances.keys()
    ):
        hops += 1
        distances |= dict.fromkeys(frontier, hops)
    return distances


def get_nodes(edges):
    return sorted({node for edge in edges for node in edge})


def test_shortest_paths(spark, edges):
    expected = [
        (node, *target_and_hops)
        for node in get_nodes(edges)
        for target_and_hops in compute_hop_distances(edges, node).items()
    ]
    assert collect_sorted_tuples(
        graphs.shortest_paths(make_edges_df(spark, edges))
    ) == sorted(expected)


def test_nearest_origins(spark, edges):
    origins = {source: f"origin {-source}" for source, _ in edges[:3]} | {
        99: "isolated"
    }
    nearest_by_node = {}
    for origin, label in origins.items():
        for node, hops in (compute_hop_distances(edges, origin) | {origin: 0}).items():
            nearest_by_node[node] = min(
                nearest_by_node.get(node, (hops, label)), (hops, label)
            )
    result_df = graphs.nearest_origins(
        make_edges_df(spark, edges),
        frame(spark, "node int, label string", origins.items()),
    )
    assert collect_sorted_tuples(result_df, "node", "hops", "label") == sorted(
        (node, *nearest) for node, nearest in nearest_by_node.items()
    )


def test_nearest_origins_does_not_materialize_all_pairs_on_long_chains(
    spark, stored_rows
):
    nodes = random.Random(6).sample(range(4002), 4002)
    reachable = nodes[:2001]
    unreachable = nodes[2001:]
    edges = [
        *zip(reachable, reachable[1:]),
        *zip(unreachable, unreachable[1:]),
        (reachable[1000], reachable[1500]),
    ]
    edges += [(9999, node) for node in reachable]
    result_df = graphs.nearest_origins(
        make_edges_df(spark, edges),
        frame(spark, "node int, label int", [(reachable[0], 7)]),
    )
    expected = [
        (node, index if index < 1500 else index - 499)
        for index, node in enumerate(reachable)
    ]
    assert collect_sorted_tuples(result_df, "node", "hops") == sorted(expected)
    assert sum(stored_rows) < 3 * len(nodes) * math.log2(len(nodes))


def test_reachability_stats(spark, edges):
    edges = [edge for edge in edges if edge[0] != edge[1]]
    expected = []
    for node in sorted({source for source, _ in edges}):
        distances = compute_hop_distances(edges, node)
        on_cycle = distances.pop(node, None) is not None
        expected.append((node, len(distances), max(distances.values()), on_cycle))
    assert (
        collect_sorted_tuples(graphs.reachability_stats(make_edges_df(spark, edges)))
        == expected
    )


def test_reachability_stats_does_not_materialize_all_pairs(spark, stored_rows):
    edges = [
        *((source, 0) for source in range(1, 301)),
        *((0, target) for target in range(1000, 2000)),
    ]
    edges += [(node, node + 1) for node in range(5000, 5009)]
    reachable_counts = dict(
        collect_sorted_tuples(
            graphs.reachability_stats(make_edges_df(spark, edges)), "node", "reached"
        )
    )
    assert (reachable_counts[0], reachable_counts[300], reachable_counts[5000]) == (
        1000,
        1001,
        9,
    ) and sum(stored_rows) < sum(reachable_counts.values()) / 20


def test_dependency_levels(spark, edges):
    cycle_nodes = [
        node for node in get_nodes(edges) if node in compute_hop_distances(edges, node)
    ]
    blocked_nodes = {
        descendant
        for node in cycle_nodes
        for descendant in compute_hop_distances(edges, node)
    }
    levels = {}
    for _ in get_nodes(edges):
        for source, target in edges:
            levels[target] = max(levels.get(target, 0), levels.get(source, 0) + 1)
    expected = [
        (node, None if node in blocked_nodes else level)
        for node, level in levels.items()
    ]
    assert collect_sorted_tuples(
        graphs.dependency_levels(make_edges_df(spark, edges))
    ) == sorted(expected)


def test_connected_components(spark, edges):
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_by_node = {
        node: min([node, *compute_hop_distances(undirected_edges, node)])
        for node in get_nodes(edges)
    }
    expected = [
        (node, component)
        for node, component in component_by_node.items()
        if node != component
    ]
    assert (
        collect_sorted_tuples(graphs.connected_components(make_edges_df(spark, edges)))
        == expected
    )


@pytest.mark.parametrize("partitions", [1, 16])
def test_resolve_chain_roots_handles_long_orphaned_and_cyclic_chains(spark, partitions):
    chain_rows = [
        (node, node - 1 if node else None, f"n{node}", node) for node in range(700)
    ]
    orphaned_rows = [(800, 999, None, 1), (801, 800, "child", 2)]
    cyclic_rows = [
        (900, 901, "", 1),
        (901, 900, "", 1),
        (902, 900, "", 1),
        (903, 903, "", 1),
    ]
    links_df = frame(
        spark,
        "node int, parent int, label string, weight long",
        chain_rows + orphaned_rows + cyclic_rows,
    )
    roots_df = graphs.resolve_chain_roots(links_df.repartition(partitions, "node"))
    expected = [
        (node, "n0", node + 1, node * (node + 1) // 2, False) for node in range(700)
    ]
    assert collect_sorted_tuples(roots_df.filter("NOT endless")) == [
        *expected,
        (800, None, 1, 1, False),
        (801, None, 2, 3, False),
    ]
    assert collect_sorted_tuples(roots_df.filter("endless"), "node") == [
        (900,),
        (901,),
        (902,),
        (903,),
    ]


def test_find_chain_members_excludes_siblings_and_missing_ancestors(spark):
    links_df = frame(
        spark,
        "node int, parent int",
        [(node, node - 1) for node in range(5, 40)] + [(50, 10)],
    )
    assert collect_sorted_tuples(
        graphs.find_chain_members(links_df, frame(spark, "node int", [(30,)]))
    ) == [(node,) for node in range(5, 31)]


def test_rebuild_order_never_broadcasts(spark, monkeypatch):
    def record_plan_and_write(df, path, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, path, **metrics)

    plans, original_write = [], session.write_observed
    monkeypatch.setattr(session, "write_observed", record_plan_and_write)
    runs = (
        run(output, 1, reads=[(source, None)], output_table=output)
        for source, output in ("ab", "bc")
    )
    order_df = rebuild_order(table(spark, "transform_runs", *runs))
    assert "Broadcast" not in "".join([*plans, get_physical_plan(order_df, run=True)])
    assert collect_sorted_tuples(order_df, "table_name", "wave", "group_size") == [
        ("a", 0, 3),
        ("b", 1, 3),
        ("c", 2, 3),
    ]
