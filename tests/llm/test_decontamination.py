from __future__ import annotations

import random
import re

import pytest

from tarn.llm import frames, jobs
from tarn.llm.decontamination import find_contamination
from tests.comparison import assert_job_matches_its_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_text,
    rows_of,
    small_batches,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_contamination_reference(text, items, width):
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        length = min(width, len(item))
        ngrams = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
        }
        for start in range(len(words) - length + 1 if length else 0):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions),
    )


def test_job_matches_reference_sql(spark, data_root):
    assert (
        assert_job_matches_its_sql(
            jobs.benchmark_contamination, spark, data_root / "sf0.01"
        )
        == 1000
    )


@pytest.mark.parametrize(
    ("width", "block_bytes"), [(10, 1 << 20), (10, 500), (7, 1 << 20)]
)
def test_hits_match_brute_force_reference(spark, width, block_bytes):
    rng = random.Random(width)

    def generate_repetitive_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(n_words)
        )

    items = [(i % 25, generate_repetitive_text(rng.randint(6, 40))) for i in range(30)]
    items += [
        (None, generate_repetitive_text(6)),
        (100, "X"),
        (101, "12, 345!"),
        (102, "?!"),
        (103, None),
        (104, ""),
        items[0],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_repetitive_text(rng.randint(0, 700)) for _ in range(60)),
        *(text for _, text in items),
    ]
    with small_batches(spark):
        benchmark_df = rows_of(spark, items, "item_id")
        result_df = find_contamination(
            make_documents_df(spark, texts),
            benchmark_df,
            window_words=width,
            block_bytes=block_bytes,
        )
        rows = sorted(result_df.collect())
    for row, text in zip(rows, texts, strict=True):
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == find_contamination_reference(text, items, width)
        assert row.n_hit == len(hit_positions)


def test_additional_blocks_write_only_hits_with_null_and_duplicate_ids(
    spark, monkeypatch
):
    writes, original_write = [], frames.write_observed

    def write_spy(df, path, **metrics):
        observed = original_write(df, path, **metrics)
        writes.append(("text" in df.columns, observed["rows"]))
        return observed

    monkeypatch.setattr(frames, "write_observed", write_spy)
    items = list(enumerate(["a b", "b c", "e"]))
    input_rows = [
        (None, "a b c d e"),
        (None, "e"),
        (1, "b c"),
        (1, "b c"),
        (1, "a b"),
        (2, None),
        *enumerate(["clean"] * 50),
    ]
    documents_df = rows_of(spark, input_rows).selectExpr(
        "*", "'mine' AS spans", "'mine' AS row_id"
    )
    result_rows = find_contamination(
        documents_df, rows_of(spark, items, "item_id").orderBy("item_id"), block_bytes=1
    ).collect()
    assert writes == [(False, 2), (False, 3)] and len(result_rows) == len(input_rows)
    for row in result_rows:
        hit_positions = [
            position for span in row.hit_spans for position in range(*span)
        ]
        assert (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        ) == find_contamination_reference(row.text, items, 10)
        assert row.spans == row.row_id == "mine"


def test_ngram_matches_at_end_of_long_document_but_not_across_documents(spark):
    item_words = generate_text(random.Random(18), 10).split()
    texts = [
        " ".join(item_words[:5]),
        " ".join(item_words[5:]),
        " ".join(item_words[:9]),
        "filler " * 200_000 + " ".join(item_words),
    ]
    documents_df = make_documents_df(spark, texts).orderBy("doc_id").coalesce(1)
    benchmark_df = rows_of(spark, [(1, " ".join(item_words))], "item_id")
    assert collect_column(find_contamination(documents_df, benchmark_df), "n_hit") == [
        0,
        0,
        0,
        10,
    ]
    assert collect_column(
        find_contamination(documents_df, benchmark_df.limit(0)), "n_words"
    ) == [5, 5, 9, 200_010]
