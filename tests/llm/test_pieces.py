from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tarn.errors import InvalidRequest, NotFound
from tarn.llm import jobs, pieces
from tarn.llm.fragments import read_tokenizer_file
from tarn.llm.max_plus import best_states
from tarn.llm.pieces import decode_pieces, encode_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_text,
    small_batches,
    read_texts,
)


def make_edge_case_texts():
    rng = random.Random(4)
    parts = [
        "the",
        " ",
        "   ",
        "\n",
        "tion",
        "a",
        "aaaa",
        "====",
        "😀",
        "漢",
        "<s>",
        "<0x41>",
        "▁",
        "é",
        "information",
    ]
    random_texts = (
        "".join(rng.choices(parts, k=rng.randint(10, 120))) for _ in range(60)
    )
    return [
        *EDGE_CASE_TEXTS,
        " " * 301,
        "=" * 333,
        "internationalization" * 20,
        "x" * 32,
        "x" * 63,
        *random_texts,
    ]


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(jobs.PIECE_MODEL))


def test_job_matches_sentencepiece_ids_and_round_trips(spark, data_root, processor):
    rows = sorted(jobs.piece_round_trip(spark, str(data_root / "sf0.01")).collect())
    assert [row.ids for row in rows] == processor.encode(
        read_texts(data_root / "sf0.01")
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in rows)


@pytest.mark.parametrize("chunk_chars", [32, 45, 10_000])
def test_token_ids_are_independent_of_chunk_boundaries(spark, processor, chunk_chars):
    texts = make_edge_case_texts()
    with small_batches(spark):
        encoded_df = encode_pieces(
            make_documents_df(spark, texts), jobs.PIECE_MODEL, chunk_chars=chunk_chars
        )
        rows = sorted(decode_pieces(encoded_df, jobs.PIECE_MODEL).collect())
    assert [row.ids for row in rows] == processor.encode([text or "" for text in texts])
    assert [row.decoded for row in rows] == [
        (text or "").replace("▁", " ") for text in texts
    ]


@pytest.mark.parametrize("chars_per_call", [1, 700, 10**9])
def test_token_ids_are_independent_of_segmentation_batch_size(
    monkeypatch, processor, chars_per_call
):
    monkeypatch.setattr(pieces, "_CHARS_PER_CALL", chars_per_call)
    model = pieces._PieceModel(read_tokenizer_file(jobs.PIECE_MODEL))
    text = "".join(filter(None, make_edge_case_texts()))
    chunks = list(
        pieces._with_score_matrices(
            model,
            list(pieces._split_into_chunks(97, model, [{"row_no": 0, "text": text}])),
        )
    )
    states = best_states([np.array(chunk["matrix"]) for chunk in chunks])
    chunks_with_states = [
        {**chunk, "entry": states[i], "exit": states[i + 1]}
        for i, chunk in enumerate(chunks)
    ]
    assert [
        token_id
        for chunk in pieces._backtrack_chunks(model, chunks_with_states)
        for token_id in chunk["ids"]
    ] == processor.encode(text)


def test_encodes_long_text_without_spaces(spark, processor):
    text = generate_text(random.Random(5), 40_000).replace(" ", "")
    assert collect_column(
        encode_pieces(make_documents_df(spark, [text]), jobs.PIECE_MODEL), "ids"
    ) == [processor.encode(text)]


def test_unigram_model_returns_highest_scoring_segmentation(spark, tmp_path):
    # Reuse the pieces and scores, appending a protobuf message that sets the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        read_tokenizer_file(jobs.PIECE_MODEL) + b"\x12\x02\x18\x01"
    )
    unigram = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(["the", "re", " in", "form", "ation", "s"], k=80))
        for _ in range(20)
    ]
    token_ids = collect_column(
        encode_pieces(
            make_documents_df(spark, texts), tmp_path / "unigram.model", chunk_chars=37
        ),
        "ids",
    )
    assert unigram.decode(token_ids) == texts
    for actual_ids, reference_ids in zip(token_ids, unigram.encode(texts)):
        assert sum(unigram.get_score(actual_ids)) >= sum(
            unigram.get_score(reference_ids)
        )


@pytest.mark.parametrize("length", range(1, 8))
def test_max_plus_scan_matches_brute_force_search(length):
    rng = np.random.default_rng(length)
    sizes = [1, *rng.integers(1, 4, length - 1), 1]
    matrices = [rng.normal(size=shape) for shape in zip(sizes, sizes[1:])]

    def score_path(states):
        return sum(
            matrix[transition]
            for matrix, transition in zip(matrices, zip(states, states[1:]))
        )

    assert tuple(best_states(matrices)) == max(
        product(*map(range, sizes)), key=score_path
    )


def test_rejects_invalid_arguments(spark):
    with pytest.raises(InvalidRequest):
        encode_pieces(make_documents_df(spark, []), jobs.PIECE_MODEL, chunk_chars=8)
    with pytest.raises(NotFound):
        encode_pieces(make_documents_df(spark, []), "missing.model")
