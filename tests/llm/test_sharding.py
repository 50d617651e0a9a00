from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import pytest

from tarn.errors import InvalidRequest
from tarn.llm import jobs, sharding
from tarn.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    rows_of,
    read_texts,
)


def assert_balanced(rows, shards, ranges_per_shard=128):
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    mean = sum(sizes.values()) / shards
    tolerance = 2 * mean / ranges_per_shard + max(row["size"] for row in rows)
    assert set(sizes) <= set(range(shards)) and all(
        abs(sizes[shard] - mean) <= tolerance for shard in range(shards)
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_balanced_shards_job_assigns_every_document(spark, data_root):
    rows = sorted(jobs.balanced_shards(spark, str(data_root / "sf0.01")).collect())
    encoded = [text.encode() for text in read_texts(data_root / "sf0.01")]
    assert [row[:4] for row in rows] == [
        (i, len(raw) + 8, zlib.crc32(raw), "bytes") for i, raw in enumerate(encoded)
    ]
    assert {row.shard for row in rows} == set(range(24))
    assert_balanced(rows, 24)


def test_splits_skewed_duplicate_group_and_colocates_small_groups(spark):
    rng = random.Random(1)
    pairs = [generate_text(rng, rng.randint(1, 9)) for _ in range(1000)] * 2
    documents = make_documents_df(
        spark, [*pairs, *["one and the same text " * 3] * 1000]
    )
    rows = assign_shards(documents, 6, ranges_per_shard=16).collect()
    assert_balanced(rows, 6, 16)
    shard_ids = defaultdict(set)
    for row in rows:
        shard_ids[row.text].add(row.shard)
    assert (
        len(shard_ids["one and the same text " * 3]) > 1
        and sum(len(shard_ids[text]) > 1 for text in set(pairs)) <= 2
    )
    assert sorted(
        assign_shards(documents.repartition(7), 6, ranges_per_shard=16).collect()
    ) == sorted(rows)


def test_assigns_slot_to_every_edge_case_row(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "x"),
        *[(50, "again")] * 40,
        (60, "é" * 500_000),
    ]
    assigned = assign_shards(rows_of(spark, rows), 4).collect()
    assert Counter(row[:3] for row in assigned) == Counter(
        (i, t, len((t or "").encode()) + 8) for i, t in rows
    )
    assert len({row.shard for row in assigned if row.doc_id == 50}) == 1
    assert_balanced(assigned, 4)


def test_writes_shards_as_partition_directories(spark, tmp_path):
    write_shards(
        make_documents_df(spark, map(str, range(100))), str(tmp_path / "shards"), 3
    )
    assert sorted(path.name for path in (tmp_path / "shards").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 100
    with pytest.raises(InvalidRequest):
        assign_shards(make_documents_df(spark, []), 0)


def test_sorts_large_shard_in_bounded_ranges(spark, monkeypatch):
    ranges, original_pack = [], sharding._packed

    def pack_spy(loads, *args):
        ranges.extend(loads)
        return original_pack(loads, *args)

    monkeypatch.setattr(sharding, "_packed", pack_spy)
    documents = make_documents_df(
        spark, [f"{i if i % 3 else 0:092}" for i in range(3000)]
    )
    rows = assign_shards(
        documents, 1, ranges_per_shard=1, max_range_bytes=10_000
    ).collect()
    assert sorted(row.slot for row in rows) == list(range(3000))
    assert max(load.bytes for load in ranges) <= 2 * 10_000 + 100
