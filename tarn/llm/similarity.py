"""Exact Jaccard self-join of documents on word shingles, using count-vector R-trees.

Distinct shingle sets are partitioned into *pages* of bounded size by their minimum hash, which tends to co-locate
similar sets. Each page is indexed by an R-tree (:mod:`tarn.llm.count_tree`). A set probes its own page and the pages
containing one of its rarest shingles. Pairs the tree cannot prune are verified against the full sets in the same task.

Finding groups takes fewer probes than listing all pairs. The first pass probes one page per rare shingle of each set,
which connects a large group of near duplicates in linear time. The second pass runs every probe that could still merge
two groups.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest
from tarn.llm.arrays import segment_sums
from tarn.llm.count_tree import CountTree, count_vectors, reaches
from tarn.llm.frames import (
    MIN_LONG,
    ROW_KEY,
    MaterializedFrame,
    select_id_and_text,
    join_on_row_key,
    keeps_columns,
    with_row_key,
)
from tarn.llm.shingles import (
    screen_candidates,
    shingle_sets,
    unpack_shingles,
    with_prefixes,
)
from tarn.operators.graphs import connected_components
from tarn.operators.keyed import join_lookup

_GROUPS = 128
_POINT_BYTES = 4 * _GROUPS
_PROBE_PAGES = 4
_FEW_CANDIDATES = 16
_LINK_COLUMNS = ("source", "target", "n_shared", "n_either")


@keeps_columns
def near_duplicate_groups(
    documents: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    page_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``is_first``, which is true for exactly one row of each group.

    Text is ASCII-lowercased and split on ASCII whitespace. A document's shingles are its distinct n-grams of ``words``
    words, compared by 64-bit hash; a shorter document has a single shingle of all its words. Two documents are linked
    if their Jaccard similarity is at least ``threshold``, and each connected component is a group. ``component_id`` is
    the group's minimum ``doc_id``, and its first row has that id. The result does not depend on ``page_bytes``.

    A null or empty text has no shingles and matches nothing. Texts are never truncated. Rows with the same id and text
    count as one document, while different texts with the same id are separate documents. A row with a null id is
    grouped normally, but represents its group (``component_id`` and ``is_first``) only if every member's id is null.
    """
    keyed_docs = with_row_key(documents)
    index = _SimilarityIndex(keyed_docs, words, threshold, page_bytes)
    members = _with_component_label(index.members, index.components())
    leaders = members.groupBy("label").agg(F.min(_row_sort_key()).alias("leader"))
    groups = MaterializedFrame(
        join_lookup(members, leaders, ["label"]).select(*ROW_KEY, "leader")
    )
    index.release()

    leader = F.coalesce("leader", _row_sort_key())
    is_first = (leader == _row_sort_key()) & (
        F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY)) == 1
    )
    grouped = keyed_docs.join(index.sizes, ROW_KEY).join(groups.rows, ROW_KEY, "left")
    return grouped.withColumns(
        {"component_id": _doc_id_from_sort_key(leader), "is_first": is_first}
    ).drop("leader", *ROW_KEY)


def similar_pairs(
    documents: DataFrame,
    *,
    words: int = 5,
    threshold: float = 0.8,
    page_bytes: int = 1 << 20,
) -> tuple[DataFrame, DataFrame]:
    """Return all pairs of similar classes and the class members, using the rules of :func:`near_duplicate_groups`.

    A class contains the documents with identical shingle sets and is identified by their minimum id. Each pair appears
    once, as ``(left_id, right_id, n_shared, n_either, jaccard)``. Members are ``(doc_id, class_id)`` and include every
    document with a match. Unlike groups, pairs grow quadratically with the number of distinct near duplicates.
    """
    index = _SimilarityIndex(
        with_row_key(select_id_and_text(documents)), words, threshold, page_bytes
    )
    links = index.all_links()
    index.release()
    classes = index.members.groupBy("node").agg(
        _doc_id_from_sort_key(F.min(_row_sort_key())).alias("class_id")
    )
    for endpoint in ("source", "target"):
        links = join_lookup(links, classes.toDF(endpoint, f"{endpoint}_id"), [endpoint])
    ids = F.array_sort(F.array("source_id", "target_id"))
    jaccard = (F.col("n_shared") / F.col("n_either")).alias("jaccard")
    pairs = links.select(
        ids[0].alias("left_id"),
        ids[1].alias("right_id"),
        "n_shared",
        "n_either",
        jaccard,
    )
    members = join_lookup(index.members, classes, ["node"])
    return pairs, members.select(
        _doc_id_from_sort_key(_row_sort_key()).alias("doc_id"), "class_id"
    )


class _SimilarityIndex:
    """Paged index of distinct candidate sets, each with a *node* id. ``members`` maps row keys to nodes."""

    def __init__(
        self, keyed_docs: DataFrame, words: int, threshold: float, page_bytes: int
    ) -> None:
        if words < 1 or page_bytes < 1 or not 0 < threshold <= 1:
            raise InvalidRequest(
                "words and page_bytes must be positive, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._page_bytes = page_bytes
        texts = keyed_docs.select(*ROW_KEY, "text")
        candidate_flags = screen_candidates(texts, words, self._threshold).rows
        self.sizes = candidate_flags.drop("may_link")

        sets = shingle_sets(
            join_on_row_key(texts, candidate_flags.filter("may_link"), "semi"), words
        )
        sets = MaterializedFrame(
            sets.withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "digest": F.sha2("shingles", 256),
                }
            )
        )
        nodes = sets.rows.groupBy("digest").agg(F.min("node").alias("node"))
        members = join_lookup(
            sets.rows.select(*ROW_KEY, "digest").distinct(), nodes, ["digest"]
        )
        self.members = MaterializedFrame(members.drop("digest")).rows
        prefixed_sets = with_prefixes(
            sets.rows.join(nodes, "node", "semi").select("node", "shingles"),
            self._threshold,
        )
        sets.release()

        self._table = MaterializedFrame(self._paged(prefixed_sets))
        prefixed_sets.release()
        self._sets = self._table.rows.select("node", "page", "shingles")
        self._postings = self._table.rows.select("node", "page", F.inline("prefix"))

    def release(self) -> None:
        """Release the materialized pages."""
        self._table.release()

    def components(self) -> DataFrame:
        """Return ``(node, component)`` for linked nodes, excluding each component's representative node."""
        first_pages = (
            self._postings.filter("early")
            .groupBy("token")
            .agg(F.min("page").alias("target"))
        )
        singletons = self._sets.withColumn("label", F.col("node"))
        probes = join_lookup(self._postings, first_pages, ["token"])
        initial_components = connected_components(
            self._searched(singletons, probes, at_home=True)
        )

        # Sets in a shingle's most frequent component are already connected, so only the other sets need to probe.
        postings = _with_component_label(self._postings, initial_components)
        label_counts = postings.groupBy("token", "label").count().groupBy("token")
        top_labels = label_counts.agg(
            F.max(F.struct("count", "label"))["label"].alias("major"),
            F.count("*").alias("labels"),
        )
        mixed_postings = MaterializedFrame(
            join_lookup(
                postings, top_labels.filter("labels > 1").drop("labels"), ["token"]
            )
        )
        candidates = join_lookup(
            mixed_postings.rows.filter("label <> major"),
            _build_inverted_index(mixed_postings.rows),
            ["token"],
        )
        probes = candidates.filter(
            "(early OR any_early) AND (has_major OR target > page) AND NOT only_label <=> label"
        )
        merges = connected_components(
            self._searched(
                _with_component_label(self._sets, initial_components),
                probes,
                at_home=False,
            )
        )
        mixed_postings.release()

        relabeled = _with_component_label(
            initial_components.toDF("member", "node"), merges
        ).selectExpr("member AS node", "label AS component")
        return relabeled.unionByName(merges)

    def all_links(self) -> DataFrame:
        """Return every pair of similar nodes exactly once."""
        postings = self._postings.withColumns(
            {"label": F.col("node"), "major": F.lit(-1)}
        )
        probes = join_lookup(
            postings, _build_inverted_index(postings), ["token"]
        ).filter("(early OR any_early) AND target > page")
        return self._searched(
            self._sets.withColumn("label", F.col("node")),
            probes,
            at_home=True,
            spanning=False,
        )

    def _paged(self, prefixed_sets: MaterializedFrame) -> DataFrame:
        """Assign each set a ``page`` by its minimum hash, salting hashes whose sets would exceed half a page."""
        total_bytes = (prefixed_sets.observed["bytes"] or 0) + prefixed_sets.observed[
            "rows"
        ] * _POINT_BYTES
        salt_counts = prefixed_sets.rows.groupBy("least").agg(
            F.ceil(2 * F.sum(_set_size_bytes()) / self._page_bytes).alias("parts")
        )
        salted_key = F.xxhash64("least", F.pmod(F.xxhash64("node"), F.col("parts")))
        page = F.pmod(
            salted_key, F.lit(max(1, math.ceil(total_bytes / self._page_bytes)))
        )
        return join_lookup(prefixed_sets.rows, salt_counts, ["least"]).select(
            "node", "shingles", "prefix", page.alias("page")
        )

    def _searched(
        self,
        sets: DataFrame,
        probes: DataFrame,
        *,
        at_home: bool,
        spanning: bool = True,
    ) -> DataFrame:
        """Find links for each ``node`` of ``probes`` in its ``target`` page.

        With ``at_home``, every set also probes its own page. Heavily probed pages are replicated so that each task
        holds one page and a bounded share of its probes.
        """
        remote_probes = (
            probes.filter("target <> page")
            .selectExpr("node", "target AS page")
            .distinct()
        )
        probe_sets = MaterializedFrame(remote_probes.join(sets.drop("page"), "node"))
        n_replicas = F.ceil(
            F.sum(_set_size_bytes()) / (_PROBE_PAGES * self._page_bytes)
        )
        replica_counts = probe_sets.rows.groupBy("page").agg(n_replicas.alias("copies"))
        build_side = join_lookup(
            sets, replica_counts, ["page"], "left" if at_home else "inner"
        )
        build_side = build_side.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.coalesce("copies", F.lit(1)) - 1))
        )
        build_side = build_side.withColumns(
            {"indexed": F.lit(True), "searches": F.lit(at_home) & (F.col("copy") == 0)}
        )
        probe_columns = {
            "copy": F.pmod(F.xxhash64("node"), F.col("copies")),
            "indexed": F.lit(False),
            "searches": F.lit(True),
        }
        probe_side = join_lookup(probe_sets.rows, replica_counts, ["page"]).withColumns(
            probe_columns
        )
        threshold = self._threshold

        def search_page(page: pa.Table) -> pa.Table:
            return _find_page_links(page, threshold, spanning)

        pages = build_side.unionByName(probe_side).groupBy("page", "copy")
        links = MaterializedFrame(
            pages.applyInArrow(
                search_page, ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)
            )
        )
        probe_sets.release()
        return links.rows


class _OverlapCounter:
    """Compares a probe set with all sets of a page in one vectorized pass."""

    def __init__(self, shingles: pa.ChunkedArray) -> None:
        self._tokens, self._offsets = unpack_shingles(shingles)

    def similar_to(self, probe: np.ndarray, threshold: Fraction) -> np.ndarray:
        """Return a boolean mask of the sets whose Jaccard similarity to ``probe`` is at least ``threshold``."""
        vocabulary, codes = self._coded
        positions = np.searchsorted(vocabulary, probe)
        in_probe = np.zeros(len(vocabulary), np.bool_)
        in_probe[positions[vocabulary.take(positions, mode="clip") == probe]] = True
        return reaches(
            segment_sums(in_probe.take(codes), self._offsets),
            np.diff(self._offsets) + len(probe),
            threshold,
        )

    @cached_property
    def _coded(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self._tokens, return_inverse=True)


def _find_page_links(page: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Query one page's R-tree and verify the candidates. With ``spanning``, skip sets that are already connected."""
    page = page.sort_by("node")
    tokens, offsets = unpack_shingles(page["shingles"])
    sets = np.split(tokens, offsets[1:-1])
    points = count_vectors(tokens, offsets, _GROUPS)
    labels = page["label"].to_numpy().copy()
    is_indexed = page["indexed"].to_numpy()
    indexed_rows = np.flatnonzero(is_indexed)
    links = []
    tree = CountTree(points[indexed_rows])
    overlap_counter = _OverlapCounter(page["shingles"].take(indexed_rows))
    for probe in np.flatnonzero(page["searches"].to_numpy()):
        candidates = indexed_rows[tree.search(points[probe], threshold)]
        if is_indexed[probe]:
            candidates = candidates[candidates < probe]
        while len(candidates := candidates[labels[candidates] != labels[probe]]):
            candidate = candidates[0]
            candidates = candidates[1:]
            left, right = sets[probe], sets[candidate]
            n_shared = np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
            if reaches(n_shared, len(left) + len(right), threshold):
                links.append(
                    (
                        labels[probe],
                        labels[candidate],
                        n_shared,
                        len(left) + len(right) - n_shared,
                    )
                )
                if spanning:
                    min_label, max_label = sorted(links[-1][:2])
                    labels[labels == max_label] = min_label
            elif len(candidates) > _FEW_CANDIDATES:
                # Filter in bulk: the tree prunes little of a large near-duplicate group just below the threshold.
                candidates = candidates[
                    overlap_counter.similar_to(left, threshold)[
                        np.searchsorted(indexed_rows, candidates)
                    ]
                ]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, len(_LINK_COLUMNS)).T), _LINK_COLUMNS
    )


def _build_inverted_index(postings: DataFrame) -> DataFrame:
    """Map each prefix shingle to its ``target`` pages, with per-page aggregates used to prune probes."""
    return postings.groupBy("token", F.col("page").alias("target")).agg(
        F.bool_or("early").alias("any_early"),
        F.bool_or(F.col("label") == F.col("major")).alias("has_major"),
        F.when(F.min("label") == F.max("label"), F.min("label")).alias("only_label"),
    )


def _with_component_label(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``label``: the component of ``node``, defaulting to the node itself."""
    joined = join_lookup(rows, components, ["node"], "left")
    return joined.withColumn("label", F.coalesce("component", "node")).drop("component")


def _set_size_bytes() -> Column:
    return F.length("shingles") + _POINT_BYTES


def _row_sort_key() -> Column:
    return F.struct((F.col("row_id") == MIN_LONG).alias("unnamed"), *ROW_KEY)


def _doc_id_from_sort_key(sort_key: Column) -> Column:
    return F.when(~sort_key["unnamed"], sort_key["row_id"])
