"""Exact substring deduplication by ranking suffixes with distributed prefix doubling.

The goal follows Lee et al., "Deduplicating Training Data Makes Language Models Better" (ACL 2022). Ranking uses
doubling with discarding from Dementiev et al., "Better External Memory Suffix Array Construction" (JEA 2008).

Storing a rank per byte would take many times the corpus size, so the suffix array is sparse. Its suffixes start at
*anchors*, the minimizers of Schleimer et al., "Winnowing" (SIGMOD 2003), and its symbols are the *phrases* between
consecutive anchors. Anchors depend only on nearby bytes, so identical *windows* (substrings of ``min_bytes`` bytes)
have identical anchors.

1. Rank the phrases. Each pass then sorts pairs of a suffix's rank and the rank 1, 2, 4, ... phrases ahead.
   A suffix is discarded once it is unique or its prefix would exceed the length threshold.
2. Use the ranks to assign an id to each window's *core*, the complete phrases starting at its first anchor.
   A window with a unique core is itself unique.
3. Combine each core id with the bytes on either side (its context), which makes the result byte-exact.
   If all occurrences of a core have the same context, a single key covers all the windows around it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest
from tarn.llm.arrays import (
    SLICE_BYTES,
    TextBuffer,
    binary_array,
    run_start_mask,
    flatten_lists,
    list_array,
    hash_rows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    merged_span_array,
    segment_sums,
)
from tarn.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    SPANS_TYPE,
    MaterializedFrame,
    keeps_columns,
    with_row_key,
)
from tarn.llm.ranking import KeyedBatch, Ranking, pack_rank_pair
from tarn.llm.spans import bytes_outside_spans, with_removed_spans
from tarn.operators.keyed import union_all

_GRAM_BYTES = 8
_SHORTEST, _LONGEST = 16, 30_000
_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_CACHED_POWERS = 2 * SLICE_BYTES
_POWERS_CACHE: dict[int, np.ndarray] = {}

# Per anchor: bytes to the next anchor, core length in phrases, whether its suffix is still being ranked, and core id.
_SUFFIXES_SCHEMA = f"{ROW_KEY_SCHEMA}, gaps array<smallint>, reaches array<smallint>, live array<boolean>, cores array<bigint>"
# Per run of windows sharing a core: start of the first window, window count, core bounds, and core id.
_RUN_COLUMNS = ("starts", "windows", "core_starts", "core_ends", "cores")
_RUNS_SCHEMA = f"{ROW_KEY_SCHEMA}, text string, " + ", ".join(
    f"{name} array<bigint>" for name in _RUN_COLUMNS
)
# Per run with a repeated core: whether the entire run is repeated, and whether its windows are keyed individually.
_RUN_FLAGS_SCHEMA = f"{ROW_KEY_SCHEMA}, starts array<bigint>, windows array<bigint>, whole array<boolean>, keyed array<boolean>"


@keeps_columns
def remove_repeated_bytes(documents: DataFrame, *, min_bytes: int = 200) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never cross
    document boundaries. Repeats are detected on the original input only. Adds ``removed_spans``, the maximal
    end-exclusive ranges of removed bytes, and ``kept_bytes``, the remainder, which is binary because a span may split a
    multi-byte character. Phrases and their context are compared by 64-bit fingerprints.

    A null text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Texts are never truncated and
    need about 50 bytes of task memory per input byte. Ids are ignored and may be null; duplicate rows count as repeats.
    """
    if not _SHORTEST <= min_bytes <= _LONGEST:
        raise InvalidRequest(f"min_bytes must be from {_SHORTEST} to {_LONGEST}")
    keyed_docs = with_row_key(documents)
    texts = keyed_docs.select(*ROW_KEY, "text").filter(
        F.octet_length("text") >= min_bytes
    )

    core_ids = _assign_core_ids(texts, min_bytes)
    run_ranking = Ranking(
        texts.join(core_ids.rows, ROW_KEY),
        partial(_run_keys, min_bytes),
        _RUNS_SCHEMA,
        "counts",
        "leads",
    )
    core_ids.release()
    window_ranking = Ranking(
        run_ranking, partial(_window_keys, min_bytes), _RUN_FLAGS_SCHEMA, "counts"
    )
    run_ranking.release()
    spans = window_ranking.map_rows(
        partial(_repeated_spans, min_bytes),
        f"{ROW_KEY_SCHEMA}, removed_spans {SPANS_TYPE}",
    )
    removed_spans = MaterializedFrame(
        spans.filter("size(removed_spans) > 0").dropDuplicates(ROW_KEY)
    )
    window_ranking.release()
    kept_bytes = bytes_outside_spans(F.col("text"), F.col("removed_spans"))
    return with_removed_spans(keyed_docs, removed_spans.rows).withColumn(
        "kept_bytes", kept_bytes
    )


def _assign_core_ids(texts: DataFrame, window: int) -> MaterializedFrame:
    """Compute ``cores`` for each text that may have a repeated core: one id per anchor, or 0 if the core is unique."""
    phrase_ranking = Ranking(
        texts, partial(_phrase_keys, window), _SUFFIXES_SCHEMA, "ranks"
    )
    passes = [
        Ranking(
            phrase_ranking,
            partial(_prefix_doubling_keys, window, 1),
            _SUFFIXES_SCHEMA,
            "ranks",
        )
    ]
    phrase_ranking.release()
    while passes[-1].keys:
        key_fn = partial(_prefix_doubling_keys, window, 2 ** len(passes))
        passes.append(Ranking(passes[-1], key_fn, _SUFFIXES_SCHEMA, "ranks"))
    ids_by_pass = (
        ranking.map_idle(_pack_core_ids, f"{ROW_KEY_SCHEMA}, cores binary")
        for ranking in passes
    )
    core_ids = MaterializedFrame(union_all(ids_by_pass).dropDuplicates(ROW_KEY))
    for ranking in passes:
        ranking.release()
    return core_ids


class _Anchors(NamedTuple):
    """Anchors of a batch of texts. Each is the first anchor of ``windows`` consecutive windows from ``starts``."""

    positions: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    reaches: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, window: int) -> _Anchors:
        spacing = _max_anchor_spacing(window)
        minimizers = _minimizers(texts.data, spacing)
        is_run_start = run_start_mask(minimizers)
        is_run_start[texts.offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
        n_windows = (
            np.minimum(np.append(starts[1:], len(minimizers)), text_ends - window + 1)
            - starts
        )
        in_bounds = starts + spacing + _GRAM_BYTES - 1 <= text_ends
        starts = starts[in_bounds]
        n_windows = np.maximum(n_windows[in_bounds], 0)
        positions = minimizers[starts]

        # A core ends at the minimizer of the last range contained in every window with the same first anchor.
        first_anchors = np.flatnonzero(n_windows)
        n_phrases = np.zeros(len(starts), np.int16)
        last_range_starts = (
            positions[first_anchors]
            + _max_core_length(window)
            - _GRAM_BYTES
            - spacing
            + 1
        )
        n_phrases[first_anchors] = (
            np.searchsorted(positions, minimizers[last_range_starts]) - first_anchors
        )
        return cls(
            positions,
            np.searchsorted(starts, texts.offsets),
            starts,
            n_windows,
            n_phrases,
        )


def _max_anchor_spacing(window: int) -> int:
    """Return the maximum distance between consecutive anchors, chosen so that two phrases fit in every core."""
    return (window - _GRAM_BYTES) // 3


def _max_core_length(window: int) -> int:
    return window - _max_anchor_spacing(window) + 1


def _minimizers(data: np.ndarray, spacing: int) -> np.ndarray:
    """For each position, return the position of the leftmost minimum-hash n-gram among the next ``spacing``."""
    padded = np.concatenate((data, np.zeros(spacing + _GRAM_BYTES, np.uint8)))
    minima = np.ndarray(
        len(data) + spacing - 1, "<u8", padded, strides=(1,)
    ) * np.uint64(_HASH_BASE)
    minima &= np.uint64(0xFFFFFFFF << 32)
    minima |= np.arange(len(minima), dtype=np.uint64)
    width, scratch = 1, np.empty_like(minima)
    while width < spacing:
        step = min(width, spacing - width)
        minima, scratch = (
            np.minimum(
                minima[:-step], minima[step:], out=scratch[: len(minima) - step]
            ),
            minima,
        )
        width += step
    minima &= np.uint64(0xFFFFFFFF)
    return minima.view(np.int64)


def _build_substring_hasher(
    data: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes polynomial hashes of substrings of ``data``, each in constant time."""
    prefix_sums = np.empty(len(data) + 1, np.uint64)
    prefix_sums[0], prefix_sums[1:] = 0, data + np.uint16(1)
    prefix_sums[1:] *= _powers(_HASH_BASE, len(data))
    np.cumsum(prefix_sums, out=prefix_sums)
    inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(data) + 1)
    return (
        lambda starts, ends: (prefix_sums[ends] - prefix_sums[starts])
        * inverse_powers[starts]
    )


def _powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base``, caching enough for a typical batch slice."""
    if count > _MAX_CACHED_POWERS:
        return np.cumprod(np.broadcast_to(np.uint64(base), count))
    if base not in _POWERS_CACHE:
        _POWERS_CACHE[base] = _powers(base, _MAX_CACHED_POWERS + 1)
    return _POWERS_CACHE[base][:count]


def _phrase_keys(window: int, batch: pa.RecordBatch) -> KeyedBatch:
    """Key each suffix by the hash of its first phrase."""
    texts = TextBuffer.of(batch["text"])
    anchors = _Anchors.of(texts, window)
    is_active = np.ones(len(anchors.positions), np.bool_)
    is_active[anchors.offsets[1:] - 1] = False
    gaps = np.where(
        is_active, np.roll(anchors.positions, -1) - anchors.positions, 0
    ).astype(np.int16)
    starts = anchors.positions[is_active]
    phrase_hashes = _build_substring_hasher(texts.data)(
        starts, starts + gaps[is_active] + _GRAM_BYTES
    )
    columns = _row_key_with_lists(
        batch,
        anchors.offsets,
        gaps,
        anchors.reaches,
        is_active,
        np.zeros(len(is_active), np.int64),
    )
    return KeyedBatch(
        columns,
        lengths_to_offsets(is_active)[anchors.offsets],
        phrase_hashes,
        gaps[is_active],
    )


def _prefix_doubling_keys(
    window: int, stride: int, batch: pa.RecordBatch
) -> KeyedBatch:
    """Assign ids to cores covered by two ranked prefixes of ``stride`` phrases, and pair ranks for the next pass."""
    (gaps, offsets), (n_phrases, _), (is_active, _) = (
        flatten_lists(batch["gaps"]),
        flatten_lists(batch["reaches"]),
        flatten_lists(batch["live"]),
    )
    core_ids = flatten_lists(batch["cores"])[0].copy()
    ranks = np.zeros(len(is_active), np.int64)
    ranks[is_active] = flatten_lists(batch["ranks"])[0]
    repeated_idx = np.flatnonzero(ranks)

    covered_idx = repeated_idx[n_phrases[repeated_idx].astype(np.int64) // stride == 1]
    tail_ranks = ranks[covered_idx + n_phrases[covered_idx] - stride]
    core_ids[covered_idx] = np.where(
        tail_ranks,
        hash_rows(n_phrases[covered_idx], ranks[covered_idx], tail_ranks).view(np.int64)
        | 1,
        0,
    )

    # A text's last anchor has no rank, so no pair crosses into the next text.
    head_idx = repeated_idx[ranks[repeated_idx + stride] > 0]
    positions = lengths_to_offsets(gaps)
    head_idx = head_idx[
        positions[head_idx + 2 * stride] - positions[head_idx] + _GRAM_BYTES
        <= _max_core_length(window)
    ]
    is_active = np.zeros(len(is_active), np.bool_)
    is_active[head_idx] = True
    row_mask = segment_sums(is_active | (core_ids != 0), offsets) > 0
    columns = [
        column.filter(row_mask)
        for column in _row_key_with_lists(
            batch, offsets, gaps, n_phrases, is_active, core_ids
        )
    ]
    return KeyedBatch(
        columns,
        lengths_to_offsets(segment_sums(is_active, offsets)[row_mask]),
        *pack_rank_pair(ranks[head_idx], ranks[head_idx + stride]),
    )


def _pack_core_ids(batch: pa.RecordBatch) -> list:
    return [
        *(batch[name] for name in ROW_KEY),
        binary_array(*flatten_lists(batch["cores"])),
    ]


def _run_keys(window: int, batch: pa.RecordBatch) -> KeyedBatch:
    """Emit two keys per run of windows with a nonzero core id: the core alone, and the core with the run's context."""
    texts = TextBuffer.of(batch["text"])
    core_ids = TextBuffer.of(batch["cores"]).data.view(np.int64)
    anchors = _Anchors.of(texts, window)
    core_anchors = np.flatnonzero(core_ids)
    starts = anchors.starts[core_anchors]
    n_windows = anchors.windows[core_anchors]
    core_ids = core_ids[core_anchors]
    core_starts = anchors.positions[core_anchors]
    core_ends = (
        anchors.positions[core_anchors + anchors.reaches[core_anchors]] + _GRAM_BYTES
    )
    extended_ids = _extended_core_ids(
        texts, core_ids, starts, core_starts, core_ends, starts + n_windows - 1 + window
    )

    offsets = np.searchsorted(core_anchors, anchors.offsets)
    text_starts = texts.offsets[parent_indices(offsets)]
    columns = _row_key_with_lists(
        batch,
        offsets,
        starts - text_starts,
        n_windows,
        core_starts - text_starts,
        core_ends - text_starts,
        core_ids,
    )
    columns.insert(len(ROW_KEY), batch["text"])
    return KeyedBatch(
        columns,
        2 * offsets,
        np.column_stack((core_ids, extended_ids)).ravel(),
        np.repeat(core_ids, 2),
    )


def _window_keys(window: int, batch: pa.RecordBatch) -> KeyedBatch:
    """Emit a key per window for runs whose core also occurs in another context. Identical runs are keyed only once."""
    texts = TextBuffer.of(batch["text"])
    offsets = flatten_lists(batch["cores"])[1]
    starts, n_windows, core_starts, core_ends, core_ids = (
        flatten_lists(batch[name])[0] for name in _RUN_COLUMNS
    )
    core_counts, run_counts = flatten_lists(batch["counts"])[0].reshape(-1, 2).T
    is_repeated_run = run_counts > 1
    is_keyed = (core_counts > run_counts) & flatten_lists(batch["leads"])[0][1::2]

    n_keys = n_windows * is_keyed
    text_starts = texts.offsets[parent_indices(offsets)]
    run_idx = parent_indices(lengths_to_offsets(n_keys))
    window_starts = concat_ranges(text_starts + starts, n_keys)
    keys = _extended_core_ids(
        texts,
        core_ids[run_idx],
        window_starts,
        (text_starts + core_starts)[run_idx],
        (text_starts + core_ends)[run_idx],
        window_starts + window,
    )
    run_values = (
        column[core_counts > 1]
        for column in (starts, n_windows, is_repeated_run, is_keyed)
    )
    columns = _row_key_with_lists(
        batch, lengths_to_offsets(core_counts > 1)[offsets], *run_values
    )
    return KeyedBatch(
        columns, lengths_to_offsets(n_keys)[offsets], keys, core_ids[run_idx]
    )


def _repeated_spans(window: int, batch: pa.RecordBatch) -> list:
    """Return the merged byte spans covered by fully repeated runs and by individually repeated windows."""
    starts, n_windows, is_repeated_run, is_keyed = (
        flatten_lists(batch[name])[0]
        for name in ("starts", "windows", "whole", "keyed")
    )
    row_idx = parent_indices(flatten_lists(batch["starts"])[1])
    n_keys = n_windows * is_keyed
    is_repeated_window = flatten_lists(batch["counts"])[0] > 1
    window_starts = concat_ranges(starts, n_keys)[is_repeated_window]
    row_idx = np.concatenate(
        (row_idx[is_repeated_run], np.repeat(row_idx, n_keys)[is_repeated_window])
    )
    first_starts = np.concatenate((starts[is_repeated_run], window_starts))
    last_starts = np.concatenate(
        ((starts + n_windows - 1)[is_repeated_run], window_starts)
    )
    return [
        *(batch[name] for name in ROW_KEY),
        merged_span_array(row_idx, first_starts, last_starts + window, len(batch)),
    ]


def _extended_core_ids(
    texts: TextBuffer, core_ids: np.ndarray, *bounds: np.ndarray
) -> np.ndarray:
    """Hash each core id with its left and right context. ``bounds`` is ``(starts, core_starts, core_ends, ends)``."""
    fingerprint, (starts, core_starts, core_ends, ends) = (
        _build_substring_hasher(texts.data),
        bounds,
    )
    return hash_rows(
        fingerprint(starts, core_starts), core_ids, fingerprint(core_ends, ends)
    ).view(np.int64)


def _row_key_with_lists(
    batch: pa.RecordBatch, offsets: np.ndarray, *values: np.ndarray
) -> list[pa.Array]:
    return [
        *(batch[name] for name in ROW_KEY),
        *(list_array(column, offsets) for column in values),
    ]
