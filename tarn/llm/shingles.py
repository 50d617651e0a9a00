"""Word shingling, candidate screening and prefix filtering for document similarity joins."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.llm.arrays import (
    TextBuffer,
    binary_array,
    run_start_mask,
    flatten_lists,
    list_array,
    hash_rows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batch,
    segment_sums,
)
from tarn.llm.frames import ROW_KEY, ROW_KEY_SCHEMA, MaterializedFrame, map_batches
from tarn.llm.ranking import KeyedBatch, Ranking


def screen_candidates(
    texts: DataFrame, words: int, threshold: Fraction
) -> MaterializedFrame:
    """Compute ``n_shingles`` and the ``may_link`` candidate flag for each row key of ``texts``.

    A set shares at least a ``threshold`` fraction of its shingles with any similar set, so it can be pruned once more
    than ``1 - threshold`` of them are known to be unique to it. A subrange of the hash space is enough to prove this
    for most documents, so only shingles in that range are counted. All other documents remain candidates, so there
    are no false negatives.
    """
    last_counted = int(min(1, (1 - threshold) * Fraction(5, 3)) * (2**64 - 1))
    key_fn = partial(_screening_keys, words, last_counted)
    ranking = Ranking(texts, key_fn, f"{ROW_KEY_SCHEMA}, n_shingles bigint", "counts")
    schema = f"{ROW_KEY_SCHEMA}, n_shingles bigint, may_link boolean"
    candidate_flags = MaterializedFrame(
        ranking.map_rows(partial(_flag_candidates, threshold), schema).distinct()
    )
    ranking.release()
    return candidate_flags


def shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """Compute ``shingles`` for each row key: the text's sorted, distinct 64-bit shingle hashes, packed as binary."""

    def hash_batch(batch: pa.RecordBatch) -> list:
        sets = [
            binary_array(*_hash_shingles(chunk["text"], words))
            for chunk in slice_batch(batch)
        ]
        return [*(batch[name] for name in ROW_KEY), pa.concat_arrays(sets)]

    return map_batches(texts, hash_batch, f"{ROW_KEY_SCHEMA}, shingles binary")


def with_prefixes(sets: DataFrame, threshold: Fraction) -> MaterializedFrame:
    """Add ``least`` (the minimum hash) and ``prefix`` to distinct ``(node, shingles)`` sets, keeping only candidates.

    With shingles ordered by ascending frequency, two similar sets must share a token in their prefixes. For the smaller
    set, that token lies in the shorter prefix marked ``early``: see Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection" (WWW 2008). Boilerplate shared by many documents sorts last and appears in few prefixes.
    """
    ranking = Ranking(sets, _all_shingle_keys, "node bigint, shingles binary", "counts")
    schema = "node bigint, shingles binary, least bigint, prefix array<struct<token: bigint, early: boolean>>"
    prefixed_sets = ranking.map_ranked(partial(_compute_prefixes, threshold), schema)
    result = MaterializedFrame(
        prefixed_sets.filter("size(prefix) > 0"), bytes=F.sum(F.length("shingles"))
    )
    ranking.release()
    return result


def unpack_shingles(
    shingles: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column of shingle sets into a flat hash array and per-set offsets."""
    data, offsets = TextBuffer.of(shingles)
    return data.view(np.uint64), offsets // 8


def _word_hashes(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every ASCII-lowercased word, and the word offsets of each text."""
    # The uint8 subtraction wraps around, so one comparison covers the range from tab to carriage return.
    in_word = (texts.data != 0x20) & (texts.data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(in_word) + 1, np.bool_)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    # Read words in 8-byte blocks. A shift drops the bytes past a short word; a long word's last two blocks may overlap.
    blocks = np.ndarray(
        len(in_word), "<u8", texts.data.tobytes().lower() + bytes(8), strides=(1,)
    )
    lengths = ends - starts
    hashes = hash_rows(
        lengths, blocks[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
    )
    long_words = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_tail_blocks)
    block_idx = concat_ranges(np.ones_like(long_words), n_tail_blocks)
    tail_blocks = blocks[
        np.minimum(starts[word_idx] + 8 * block_idx, ends[word_idx] - 8)
    ]
    hashes[long_words] += segment_sums(
        hash_rows(-block_idx, tail_blocks), lengths_to_offsets(n_tail_blocks)
    )
    return hashes, np.searchsorted(starts, texts.offsets)


def _hash_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, word_offsets = _word_hashes(TextBuffer.of(column))
    lengths = np.diff(word_offsets)
    # Zero-pad texts with fewer than `width` words so that each produces a single shingle.
    padded_offsets = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = words
    window_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for step in range(width):
        window_hashes *= np.uint64(0x9E3779B97F4A7C15)
        window_hashes += padded[step : step + len(window_hashes)]

    counts = np.where(lengths > 0, np.diff(padded_offsets) - width + 1, 0)
    hashes = hash_rows(window_hashes[concat_ranges(padded_offsets[:-1], counts)])
    offsets = lengths_to_offsets(counts)
    for start, end in zip(offsets[:-1], offsets[1:]):
        hashes[start:end].sort()
    distinct_idx = np.flatnonzero(run_start_mask(parent_indices(offsets), hashes))
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _screening_keys(words: int, last_counted: int, batch: pa.RecordBatch) -> KeyedBatch:
    hashes, offsets = _hash_shingles(batch["text"], words)
    sampled_idx = np.flatnonzero(hashes <= np.uint64(last_counted))
    columns = [*(batch[name] for name in ROW_KEY), np.diff(offsets)]
    return KeyedBatch(
        columns, np.searchsorted(sampled_idx, offsets), hashes[sampled_idx]
    )


def _flag_candidates(threshold: Fraction, batch: pa.RecordBatch) -> list:
    sizes, (counts, offsets) = batch["n_shingles"].to_numpy(), flatten_lists(
        batch["counts"]
    )
    n_singletons = segment_sums(counts == 1, offsets)
    may_link = (sizes > 0) & (
        (sizes - n_singletons) * threshold.denominator >= sizes * threshold.numerator
    )
    return [*(batch[name] for name in ROW_KEY), sizes, may_link]


def _all_shingle_keys(batch: pa.RecordBatch) -> KeyedBatch:
    hashes, offsets = unpack_shingles(batch["shingles"])
    return KeyedBatch([batch["node"], batch["shingles"]], offsets, hashes)


def _compute_prefixes(threshold: Fraction, batch: pa.RecordBatch) -> list:
    (hashes, offsets), (counts, _) = unpack_shingles(batch["shingles"]), flatten_lists(
        batch["counts"]
    )
    sizes = np.diff(offsets)

    def prefix_len(min_overlap: Fraction) -> np.ndarray:
        return (
            sizes
            * (min_overlap.denominator - min_overlap.numerator)
            // min_overlap.denominator
            + 1
        )

    positions = concat_ranges(offsets[:-1], prefix_len(threshold))
    early = positions < np.repeat(
        offsets[:-1] + prefix_len(2 * threshold / (1 + threshold)),
        prefix_len(threshold),
    )
    prefix_idx = np.lexsort((counts, parent_indices(offsets)))[positions]
    is_shared = counts[prefix_idx] > 1
    tokens = pa.StructArray.from_arrays(
        [hashes[prefix_idx[is_shared]].view(np.int64), early[is_shared]],
        ["token", "early"],
    )
    prefix = list_array(
        tokens, lengths_to_offsets(is_shared)[lengths_to_offsets(prefix_len(threshold))]
    )
    return [
        batch["node"],
        batch["shingles"],
        hashes[offsets[:-1]].view(np.int64),
        prefix,
    ]
