"""Graph traversals as iterative joins. Edges are ``(source, target)`` rows; nodes can be of any orderable type.

Each iteration is materialized in the shared scratch directory, and metrics observed during the write determine whether
it has converged. Traversals have no depth limit, and all of them terminate on cyclic graphs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.operators.fan_out import join_in_tiles
from tarn.operators.keyed import join_lookup, hint_shuffle_join, union_all
from tarn.session import materialize, materialize_observed, run_concurrently

_JOINS_PER_PASS = 4
_BREADTH_FIRST_PASSES = 6
# How a candidate distance was found. Ties are broken in this order.
_KNOWN, _BY_SHORTCUT, _BY_STEPS = range(3)


def resolve_chain_roots(links: DataFrame) -> DataFrame:
    """Follow ``parent`` from every ``node`` until it is null or references a missing node.

    ``links`` has one ``(node, parent, label, weight)`` row per node. The result also has one row per node: ``last`` is
    the label of the last node visited, ``length`` is the number of visited nodes and ``weight`` is their total weight.
    ``endless`` flags paths that enter a cycle; the other columns are undefined for those rows.

    Links within an Arrow batch are resolved locally, so co-locating related rows improves performance. The rest are
    resolved by pointer jumping: the number of iterations is logarithmic in the length of the longest chain, and only
    unresolved paths are rewritten.
    """
    is_unresolved = F.col("parent").isNotNull()
    initial_paths = links.selectExpr(
        "node", "parent", "label AS last", "1L AS length", "bigint(weight) AS weight"
    )
    paths, observed = materialize_observed(
        _advance_walks_within_batches(initial_paths), open=F.count_if(is_unresolved)
    )
    resolved_dfs = []
    while observed["open"]:
        segments = union_all([*resolved_dfs, paths]).alias("ahead")
        resolved_dfs.append(paths.filter(~is_unresolved))
        paths = paths.filter(is_unresolved)
        for _ in range(_JOINS_PER_PASS):
            paths = (
                paths.alias("walk")
                .join(segments, F.expr("walk.parent = ahead.node"), "left")
                .selectExpr(
                    "walk.node",
                    "ahead.parent",
                    "if(ahead.node IS NULL, walk.last, ahead.last) AS last",
                    "walk.length + coalesce(ahead.length, 0) AS length",
                    "walk.weight + coalesce(ahead.weight, 0) AS weight",
                )
            )
        paths, observed = materialize_observed(paths, open=F.count_if(is_unresolved))
        if observed["open"] == observed["rows"]:
            break
    return union_all([*resolved_dfs, paths]).select(
        "node", "last", "length", "weight", is_unresolved.alias("endless")
    )


def find_chain_members(links: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each distinct ``node`` on a chain of ``(node, parent)`` links that begins in ``start_nodes``.

    Uses pointer jumping: each iteration doubles the jump length, and with it the distance covered from a start node.
    """
    members = materialize(start_nodes.distinct())
    # Drop links into start nodes, since the rest of such a chain is traversed from that start node.
    jumps = materialize(
        links.select("node", "parent")
        .dropna()
        .join(members.toDF("parent"), "parent", "anti")
    )
    while True:
        ancestors = (
            jumps.join(members, "node", "semi").selectExpr("parent AS node").distinct()
        )
        doubled_jumps = jumps.alias("near").join(
            jumps.alias("far"), F.expr("near.parent = far.node")
        )
        writes = [
            partial(materialize_observed, ancestors.join(members, "node", "anti")),
            partial(materialize, doubled_jumps.select("near.node", "far.parent")),
        ]
        (new_members, observed), jumps = run_concurrently(links.sparkSession, writes)
        if not observed["rows"]:
            return members.join(links, "node", "semi")
        members = members.union(new_members)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return all-pairs shortest path lengths as ``(source, target, hops)``. A node on a cycle is paired with itself.

    Once all paths of up to ``max_hops`` are known, those of exactly ``max_hops`` are extended by the known paths, which
    doubles ``max_hops``. If high-degree nodes make these frontier pairs outnumber the edges, the join could be cubic in
    the node count, so that iteration extends paths by a single edge instead. Only new pairs are written.
    """
    new_paths, observed = materialize_observed(
        edges.distinct().withColumn("hops", F.lit(1)), farthest=F.count("hops")
    )
    known_paths = new_paths
    max_hops = 1
    edge_count = observed["rows"]
    pair_count = observed["rows"]
    while observed["farthest"]:
        stride = max_hops if observed["farthest"] <= 2 * edge_count else 1
        prefixes = new_paths.filter(F.col("hops") == max_hops).selectExpr(
            "source", "target AS via"
        )
        suffixes = known_paths.filter(F.col("hops") <= stride).withColumnRenamed(
            "source", "via"
        )
        extended_paths = (
            join_in_tiles(
                prefixes,
                suffixes,
                ["via"],
                most_pairs=observed["farthest"] * pair_count,
            )
            .groupBy("source", "target")
            .agg((F.min("hops") + max_hops).alias("hops"))
            .join(known_paths, ["source", "target"], "anti")
        )
        max_hops += stride
        new_paths, observed = materialize_observed(
            extended_paths, farthest=F.count_if(F.col("hops") == max_hops)
        )
        known_paths = known_paths.unionByName(new_paths)
        pair_count = pair_count + observed["rows"]
    return known_paths


def nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable node's nearest origin as ``(node, hops, label)``, breaking ties by smallest label.

    ``origins`` has one ``(node, label)`` row per origin. Breadth-first search keeps one row per node. Nodes still
    unvisited after a few iterations lie on long chains and are reached using one shortcut edge per node.
    """
    steps = _steps(edges)
    frontier = visited = materialize(origins.withColumn("hops", F.lit(0)))
    for iteration in range(1, _BREADTH_FIRST_PASSES + 1):
        is_farthest = F.col("hops") == iteration * _JOINS_PER_PASS
        unvisited = _expand_frontier(steps, frontier).join(visited, "node", "anti")
        new_nodes, observed = materialize_observed(
            unvisited, farthest=F.count_if(is_farthest)
        )
        frontier = new_nodes.filter(is_farthest)
        visited = visited.unionByName(new_nodes)
        if not observed["farthest"]:
            return visited
    remaining_steps = materialize(
        steps.join(visited.selectExpr("node AS target"), "target", "anti")
    )
    return visited.unionByName(_propagate_with_shortcuts(remaining_steps, frontier))


def reachability_stats(edges: DataFrame) -> DataFrame:
    """Return each source ``node``'s reachable node count (``reached``), max hops (``farthest``) and ``on_cycle`` flag.

    The count excludes the node itself. Bitmaps avoid storing a row per node pair: targets are indexed so that siblings
    are adjacent, and each row holds a node's reachability bitmap for a block of 64 targets. Bitmaps propagate along
    reversed edges; once a block converges, only its aggregates are kept.
    """
    sorted_targets = (
        edges.groupBy("target")
        .agg(F.min("source").alias("parent"))
        .orderBy("parent", "target")
    )
    indexed = sorted_targets.withColumn("no", F.monotonically_increasing_id())
    target_bits = materialize(
        indexed.selectExpr(
            "target", "no div 64 AS block", "shiftleft(1L, int(no % 64)) AS bit"
        )
    )
    edges_by_block = join_lookup(edges, target_bits, ["target"]).groupBy(
        F.col("source").alias("node"), "block"
    )
    bitmaps = edges_by_block.agg(F.bit_or("bit").alias("bits"), F.lit(1).alias("hops"))
    reverse_steps = _steps(edges.selectExpr("target AS source", "source AS target"))
    reverse_steps = materialize(
        join_lookup(
            reverse_steps,
            target_bits.toDF("target", "own_block", "own_bit"),
            ["target"],
            "left",
        )
    )
    is_self_loop = F.col("step") == 0
    hops = 1
    partial_stats = []
    while True:
        for _ in range(_JOINS_PER_PASS):
            hops += 1
            joined = join_lookup(
                reverse_steps, bitmaps.withColumnRenamed("node", "source"), ["source"]
            )
            bitmaps = joined.groupBy(F.col("target").alias("node"), "block").agg(
                F.bit_or("bits").alias("bits"),
                F.bit_or(F.when(is_self_loop, F.col("bits")).otherwise(0)).alias(
                    "old_bits"
                ),
                F.max(F.when(is_self_loop, F.col("hops"))).alias("hops"),
                F.expr("bit_or(if(block = own_block, own_bit, 0L)) AS own"),
            )
            bitmaps = bitmaps.withColumn(
                "hops", F.expr(f"if(bits & ~(old_bits | own) <> 0, {hops}, hops)")
            ).drop("old_bits")
        bitmaps, observed = materialize_observed(
            bitmaps, growing=F.count_if(F.col("hops") == hops)
        )
        if not observed["growing"]:
            return _aggregate_reachability(
                union_all([*partial_stats, _block_reachability(bitmaps)])
            )
        active_blocks = bitmaps.filter(F.col("hops") == hops).select("block").distinct()
        partial_stats.append(
            materialize(
                _aggregate_reachability(
                    _block_reachability(
                        join_lookup(bitmaps, active_blocks, ["block"], "anti")
                    )
                )
            )
        )
        bitmaps = join_lookup(bitmaps, active_blocks, ["block"], "semi")


def dependency_levels(edges: DataFrame) -> DataFrame:
    """Return ``(node, level)`` per target: its longest incoming path length, or null on or downstream of a cycle.

    Each iteration finalizes the next few levels and continues with the deeper nodes. If a level is empty while deeper
    nodes remain, those nodes depend on a cycle.
    """
    steps = _steps(edges)
    frontier = _initial_levels(steps)
    max_level = 1
    level_dfs = []
    while True:
        max_level += _JOINS_PER_PASS
        is_at_max_level = F.col("level") == max_level
        levels, observed = materialize_observed(
            _propagate_levels(steps, frontier),
            deeper=F.count_if(is_at_max_level),
            last=F.count_if(F.col("level") == max_level - 1),
        )
        level_dfs.append(levels)
        if not (observed["deeper"] and observed["last"]):
            return (
                union_all(level_dfs)
                .groupBy("node")
                .agg(F.nullif(F.max("level"), F.lit(max_level)).alias("level"))
            )
        frontier = levels.filter(is_at_max_level)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, ignoring edge direction. A component's ID is its smallest node, which has no row.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (SoCC 2014). Neither step adds edges, and a high-degree node's neighbours are aggregated rather than collected.
    """
    pairs = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    ).filter("high <> low")
    while True:
        min_neighbours = pairs.groupBy(F.col("high").alias("low")).agg(
            F.min("low").alias("lowest")
        )
        pairs = join_lookup(
            pairs, hint_shuffle_join(min_neighbours), ["low"], "left"
        ).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        min_neighbours = pairs.groupBy("high").agg(F.min("low").alias("lowest"))
        pairs = join_lookup(
            pairs, hint_shuffle_join(min_neighbours), ["high"]
        ).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        pairs = pairs.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        pairs, observed = materialize_observed(pairs, moved=F.count_if("moved"))
        if not observed["moved"]:
            return pairs.selectExpr("high AS node", "low AS component")


def _advance_walks_within_batches(paths: DataFrame) -> DataFrame:
    """Advance each path as far as possible using only the rows in its own Arrow batch."""

    def advance_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, parent, last, *counters = batch.columns
            parent_idx = np.array(pc.index_in(parent, node).fill_null(-1))
            end_idx = np.arange(len(batch))
            totals = np.array(counters)
            for _ in range(len(batch).bit_length()):
                active_idx = np.flatnonzero(parent_idx >= 0)
                next_idx = parent_idx[active_idx]
                totals[:, active_idx] += totals[:, next_idx]
                end_idx[active_idx], parent_idx[active_idx] = (
                    end_idx[next_idx],
                    parent_idx[next_idx],
                )
            yield pa.record_batch(
                [node, parent.take(end_idx), last.take(end_idx), *totals],
                batch.schema.names,
            )

    return paths.mapInArrow(advance_batches, paths.schema)


def _propagate_with_shortcuts(steps: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the minimum ``(hops, label)`` for each node reachable from ``frontier`` via ``steps``.

    Each node has one shortcut edge, which follows its deepest predecessors and doubles in length every iteration, so a
    chain takes a logarithmic number of iterations. A shortcut is a valid path but not necessarily the shortest, so the
    search continues from every improved node until convergence.
    """
    depths = _propagate_levels(steps, _initial_levels(steps)).toDF("source", "depth")
    in_edges = join_lookup(steps.filter("step = 1"), depths, ["source"]).groupBy(
        "target"
    )
    parents = materialize(
        in_edges.agg(
            F.max(F.struct("depth", "source"))["source"].alias("source"),
            F.expr("1 AS step"),
        )
    )
    distances = frontier = materialize(_expand_frontier(steps, frontier))
    shortcuts = parents
    while True:
        shortcut_paths = _traverse_edges(shortcuts, distances).withColumn(
            "way", F.lit(_BY_SHORTCUT)
        )
        bfs_paths = _expand_frontier(steps, frontier).withColumn(
            "way", F.lit(_BY_STEPS)
        )
        candidates = union_all(
            [distances.withColumn("way", F.lit(_KNOWN)), shortcut_paths, bfs_paths]
        ).groupBy("node")
        nearest = candidates.agg(
            F.min(F.struct("hops", "label", "way")).alias("best")
        ).select("node", "best.*")
        is_improved = F.col("way") != _KNOWN
        used_shortcut = F.col("way") == _BY_SHORTCUT
        distances, observed = materialize_observed(
            nearest, new=F.count_if(is_improved), leapt=F.count_if(used_shortcut)
        )
        if not observed["new"]:
            return distances.drop("way")
        frontier = distances.filter(is_improved)
        doubled_shortcuts = join_lookup(
            shortcuts, shortcuts.toDF("source", "start", "first_step"), ["source"]
        )
        doubled_shortcuts = doubled_shortcuts.selectExpr(
            "target", "start AS source", "step + first_step AS step"
        )
        # If no shortcut improved a node, they are too long for the chains now being entered, so reset them to one hop.
        shortcuts = materialize(doubled_shortcuts) if observed["leapt"] else parents


def _expand_frontier(steps: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the minimum ``(hops, label)`` for each target within ``_JOINS_PER_PASS`` hops of ``frontier``."""
    for _ in range(_JOINS_PER_PASS):
        frontier = _select_nearest(_traverse_edges(steps, frontier))
    return frontier


def _traverse_edges(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    joined = join_lookup(steps, nodes.withColumnRenamed("node", "source"), ["source"])
    return joined.selectExpr("target AS node", "hops + step AS hops", "label")


def _initial_levels(steps: DataFrame) -> DataFrame:
    return steps.filter("step = 0").selectExpr("target AS node", "1 AS level")


def _propagate_levels(steps: DataFrame, levels: DataFrame) -> DataFrame:
    """Propagate the longest-path lengths in ``levels`` by another ``_JOINS_PER_PASS`` hops."""
    for _ in range(_JOINS_PER_PASS):
        joined = join_lookup(
            steps,
            hint_shuffle_join(levels.withColumnRenamed("node", "source")),
            ["source"],
        )
        levels = joined.groupBy(F.col("target").alias("node")).agg(
            F.expr("max(level + step) AS level")
        )
    return levels


def _block_reachability(bitmaps: DataFrame) -> DataFrame:
    stat_exprs = (
        "bit_count(bits & ~own) AS reached",
        "hops AS farthest",
        "bits & own <> 0 AS on_cycle",
    )
    return bitmaps.selectExpr("node", *stat_exprs)


def _aggregate_reachability(partial_stats: DataFrame) -> DataFrame:
    return partial_stats.groupBy("node").agg(
        F.sum("reached").alias("reached"),
        F.max("farthest").alias("farthest"),
        F.max("on_cycle").alias("on_cycle"),
    )


def _steps(edges: DataFrame) -> DataFrame:
    """Return the edges with a ``step`` length of 1, plus a zero-length self-loop on each target.

    The self-loops let an inner join retain earlier results. An outer join would too, but Spark could not split the
    skewed partition of a high-degree node in it.
    """
    steps_expr = (
        "inline(array(struct(source, 1 AS step), struct(target AS source, 0 AS step)))"
    )
    return materialize(edges.selectExpr(steps_expr, "target").distinct())


def _select_nearest(candidates: DataFrame) -> DataFrame:
    nearest = candidates.groupBy("node").agg(
        F.min(F.struct("hops", "label")).alias("best")
    )
    return nearest.select("node", "best.*")
