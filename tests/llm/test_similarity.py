from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tarn.llm import jobs, similarity
from tarn.llm.arrays import binary_array, lengths_to_offsets
from tarn.llm.count_tree import CountTree, count_vectors, reaches
from tarn.llm.frames import MaterializedFrame
from tarn.llm.similarity import near_duplicate_groups, similar_pairs
from tests.comparison import assert_job_matches_its_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    replace_random_words,
    generate_text,
    rows_of,
    small_batches,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(sets, threshold):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        pair
        for pair in pairs
        if pair[2] and pair[2] >= Fraction(str(threshold)) * pair[3]
    ]


def label_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for left, right, *_ in edges:
        low, high = sorted((labels[left], labels[right]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicate_texts():
    """Generate duplicates, edit chains and shared passages with similarities above and below the threshold."""
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "12  345", "ÉTÉ", "été"]
    passage = generate_text(rng, 60)
    for _ in range(12):
        variants = [generate_text(rng, rng.randint(20, 200))]
        for _ in range(rng.randint(1, 30)):
            variants.append(
                replace_random_words(rng, rng.choice(variants), rng.randint(0, 4))
            )
        texts += variants
    texts += [f"{generate_text(rng, rng.randint(1, 20))} {passage}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_near_duplicates_job_matches_reference_sql(spark, data_root):
    assert (
        assert_job_matches_its_sql(jobs.near_duplicates, spark, data_root / "sf0.01")
        == 1000
    )


@pytest.mark.parametrize(
    ("words", "threshold", "page_bytes"),
    [(5, 0.8, 1 << 20), (5, 0.8, 2000), (2, 0.93, 5000)],
)
def test_groups_match_brute_force_comparison(spark, words, threshold, page_bytes):
    texts = make_near_duplicate_texts()
    sets = [make_shingles(text, words) for text in texts]
    with small_batches(spark):
        options = {"words": words, "threshold": threshold, "page_bytes": page_bytes}
        rows = sorted(
            near_duplicate_groups(make_documents_df(spark, texts), **options).collect()
        )
    assert [row.n_shingles for row in rows] == list(map(len, sets))
    assert [row.component_id for row in rows] == label_components(
        len(texts), find_similar_pairs(sets, threshold)
    )
    assert all(row.is_first == (row.doc_id == row.component_id) for row in rows)


def test_similar_pairs_returns_all_edges_between_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts()
    sets = [make_shingles(text, 5) for text in texts]
    set_ids = [sets.index(shingles) for shingles in sets]
    edges = find_similar_pairs(sets, 0.8)
    pairs, members = similar_pairs(make_documents_df(spark, texts), page_bytes=4000)
    expected = {
        (*sorted((set_ids[a], set_ids[b])), *sizes)
        for a, b, *sizes in edges
        if sets[a] != sets[b]
    }
    assert sorted(row[:4] for row in pairs.collect()) == sorted(expected)
    assert (
        {(i, set_ids[i]) for edge in edges for i in edge[:2]}
        <= set(members.collect())
        <= set(enumerate(set_ids))
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(104)]
    other_words = [f"v{i}" for i in range(104)]
    texts = [
        " ".join(part) for part in (words, words[:84], other_words, other_words[:83])
    ]
    assert collect_column(
        near_duplicate_groups(make_documents_df(spark, texts)), "component_id"
    ) == [0, 0, 2, 3]


def test_handles_null_and_duplicate_ids(spark):
    text = generate_text(random.Random(9), 150_000)
    rows = [
        (None, text),
        (7, text + " more"),
        (7, text + " more"),
        (7, "other"),
        (None, "alone"),
        (3, None),
        (3, None),
    ]
    grouped = (
        near_duplicate_groups(rows_of(spark, rows))
        .select("doc_id", "component_id", "is_first")
        .collect()
    )
    expected = [
        (None, 7, False),
        (7, 7, True),
        (7, 7, False),
        (7, 7, True),
        (None, None, True),
        (3, 3, True),
    ]
    assert sorted(map(tuple, grouped), key=repr) == sorted(
        [*expected, (3, 3, False)], key=repr
    )


def test_groups_large_cluster_without_materializing_all_pairs(spark, monkeypatch):
    rng = random.Random(10)
    row_counts = []
    original_init = MaterializedFrame.__init__

    def init_spy(self, df, **metrics):
        original_init(self, df, **metrics)
        row_counts.append(self.observed["rows"])

    monkeypatch.setattr(MaterializedFrame, "__init__", init_spy)
    base_text = generate_text(rng, 150)
    documents = make_documents_df(
        spark, [replace_random_words(rng, base_text, 1) for _ in range(3000)]
    )
    assert set(
        collect_column(
            near_duplicate_groups(documents, page_bytes=100_000), "component_id"
        )
    ) == {0}
    assert max(row_counts) < 10 * 3000


def test_count_tree_search_matches_linear_scan():
    rng = np.random.default_rng(11)
    offsets = lengths_to_offsets(rng.integers(20, 60, 700))
    points = count_vectors(
        rng.integers(0, 2**63, offsets[-1]).astype(np.uint64), offsets, 6
    )
    tree = CountTree(points)
    for point in points[:100]:
        overlap_bounds = np.minimum(points, point).sum(axis=1)
        expected = np.flatnonzero(
            5 * overlap_bounds >= 4 * np.maximum(points, point).sum(axis=1)
        )
        assert (
            sorted(tree.search(point, Fraction(4, 5))) == list(expected)
            and len(expected) < 100
        )


def test_prunes_group_comparisons_for_set_just_below_threshold(monkeypatch):
    rng, comparisons = np.random.default_rng(5), []
    base_hashes = rng.integers(0, 2**63, 1000, np.uint64)

    def make_variant(num_changed):
        return np.sort(
            np.append(
                base_hashes[num_changed:],
                rng.integers(0, 2**63, num_changed, np.uint64),
            )
        )

    sets = [
        *(make_variant(1) for _ in range(100)),
        make_variant(112),
        make_variant(111),
    ]
    is_probe = np.arange(102) >= 100
    labels = [0] * 100 + [100, 101]
    packed = binary_array(np.concatenate(sets), lengths_to_offsets([1000] * 102))
    page = {
        "node": range(102),
        "label": labels,
        "shingles": packed,
        "indexed": ~is_probe,
        "searches": is_probe,
    }
    monkeypatch.setattr(
        similarity, "reaches", lambda *args: comparisons.append(args) or reaches(*args)
    )
    edges = similarity._find_page_links(pa.table(page), Fraction(4, 5), spanning=True)
    assert edges.to_pylist() == [
        {"source": 101, "target": 0, "n_shared": 889, "n_either": 1111}
    ]
    assert len(comparisons) == 3
