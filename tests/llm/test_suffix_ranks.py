from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from tarn.errors import InvalidRequest
from tarn.llm import jobs, ranking, suffix_ranks
from tarn.llm.suffix_ranks import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    replace_random_words,
    generate_text,
    rows_of,
    small_batches,
    read_texts,
)


def remove_duplicate_spans_reference(texts, window):
    """Yield the removed spans and remaining bytes of each text by counting every byte window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        raw[start : start + window]
        for raw in encoded
        for start in range(len(raw) - window + 1)
    )
    for raw in encoded:
        mask = bytearray(len(raw))
        for start in range(len(raw) - window + 1):
            if counts[raw[start : start + window]] > 1:
                mask[start : start + window] = b"x" * window
        yield [match.span() for match in re.finditer(b"x+", mask)], bytes(
            b for b, drop in zip(raw, mask) if not drop
        )


def test_repeated_bytes_job_matches_brute_force_reference(spark, data_root):
    texts = read_texts(data_root / "sf0.01")
    expected = [
        (
            i,
            len(texts[i].encode()),
            len(texts[i].encode()) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for i, (spans, deduped) in enumerate(
            remove_duplicate_spans_reference(texts, 200)
        )
    ]
    assert (
        sorted(jobs.repeated_bytes(spark, str(data_root / "sf0.01")).collect())
        == expected
    )


@pytest.mark.parametrize("window", [16, 50, 200])
def test_span_removal_is_byte_exact(spark, monkeypatch, window):
    rng = random.Random(window)
    prose = generate_text(rng, 3000)
    ab_text = "".join(rng.choices("ab", k=4000))
    texts = [
        *EDGE_CASE_TEXTS,
        "c" * window,
        "d" * (window + 1),
        "éü" * window,
        prose[:1500],
        replace_random_words(rng, prose[:1500], 5),
    ]
    for source in (prose, ab_text):
        for _ in range(50):
            starts = (
                rng.randrange(len(source) - 2 * window)
                for _ in range(rng.randint(1, 4))
            )
            texts.append(
                "|".join(
                    source[start : start + rng.randint(window - 3, 2 * window)]
                    for start in starts
                )
            )
    monkeypatch.setattr(ranking, "KEYS_PER_RANGE", 300)
    with small_batches(spark):
        rows = sorted(
            remove_repeated_bytes(
                make_documents_df(spark, texts), min_bytes=window
            ).collect()
        )
    assert [(row.removed_spans, row.kept_bytes) for row in rows] == list(
        remove_duplicate_spans_reference(texts, window)
    )


def test_matches_require_min_bytes_and_respect_document_boundaries(spark):
    span_a, span_b, span_c = (
        "".join(random.Random(seed).choices("abcdefgh", k=200)) for seed in range(3)
    )
    texts = [
        f"1{span_a}2",
        f"3{span_a}4",
        f"5{span_b[:199]}6",
        f"7{span_b[:199]}8",
        "9" + span_b[:150][::-1] + span_c[:100],
    ]
    texts += [span_c[100:] + span_a[:150][::-1], span_c]
    deduped = collect_column(
        remove_repeated_bytes(
            make_documents_df(spark, texts).orderBy("doc_id").coalesce(1)
        ),
        "kept_bytes",
    )
    assert deduped == [b"12", b"34", *(text.encode() for text in texts[2:])]


def test_removes_duplicate_spans_regardless_of_doc_id(spark):
    long = generate_text(random.Random(12), 200_000)
    short = generate_text(random.Random(13), 60)
    result_df = remove_repeated_bytes(
        rows_of(spark, [(None, short), (None, short), (1, f"{long}!"), (1, f"?{long}")])
    )
    assert sorted(row.kept_bytes for row in result_df.collect()) == [
        b"",
        b"",
        b"!",
        b"?",
    ]
    with pytest.raises(InvalidRequest):
        remove_repeated_bytes(result_df, min_bytes=3)


def test_substring_hasher_caches_powers_and_is_consistent_across_text_lengths(
    monkeypatch,
):
    data = np.random.default_rng(3).integers(0, 256, 1 << 20, np.uint8)
    expected = suffix_ranks._build_substring_hasher(data)(
        np.array([900_000]), np.array([900_200])
    )
    suffix_ranks._build_substring_hasher(data[:10])
    monkeypatch.setattr(np, "cumprod", None)
    assert (
        suffix_ranks._build_substring_hasher(data[899_990:901_000])(
            np.array([10]), np.array([210])
        )
        == expected
    )
