"""Vectorized NumPy helpers for Arrow string and list columns, avoiding Python loops over bytes or words.

A list column is stored as flat ``values`` and ``offsets`` arrays: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 256 << 10


class TextBuffer(NamedTuple):
    """String or binary values stored in one contiguous byte buffer."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from an Arrow column, treating nulls as empty values."""
        column = as_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
        if not offsets[-1]:
            return cls(np.empty(0, np.uint8), offsets)
        _, offsets_buffer, data_buffer = column.buffers()
        start_offset = np.frombuffer(offsets_buffer, np.int64, 1, 8 * column.offset)[0]
        return cls(
            np.frombuffer(data_buffer, np.uint8, offsets[-1], start_offset), offsets
        )

    def pieces(self, starts: np.ndarray, ends: np.ndarray) -> TextBuffer:
        """Copy the given byte ranges into a new buffer."""
        return TextBuffer(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def strings(self) -> pa.Array:
        """Return the values as an Arrow string array."""
        return binary_array(self.data, self.offsets).view(pa.string())


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words. ``codes`` index ``vocabulary``; ``starts`` and ``ends`` are text buffer offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, word_byte_pattern: bytes) -> TokenizedTexts:
        """Lowercase ASCII letters, then tokenize into maximal runs of the character class ``word_byte_pattern``."""
        lowercased = texts.data.tobytes().lower()
        lookup_table = bytes(
            bool(re.fullmatch(word_byte_pattern, bytes([byte]))) for byte in range(256)
        )
        in_word = np.frombuffer(lowercased.translate(lookup_table), np.bool_)
        continues_word = np.zeros(len(in_word) + 1, np.bool_)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_bytes = lowercased.translate(
            None, bytes(byte for byte in range(256) if not lookup_table[byte])
        )
        encoded = (
            TextBuffer(
                np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(ends - starts)
            )
            .strings()
            .dictionary_encode()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, texts.offsets),
            starts,
            ends,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        unique_words = self.vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.codes]


def slice_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch into row slices small enough for their intermediate arrays to fit in the CPU cache."""
    rows_per_slice = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
    return [
        batch.slice(start, rows_per_slice)
        for start in range(0, max(1, len(batch)), rows_per_slice)
    ]


def as_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single Arrow array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column."""
    lists = as_contiguous_array(lists)
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list column from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list's raw bytes into a binary column, which Spark can transfer without per-element processing."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def merged_span_array(
    row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, num_rows: int
) -> pa.Array:
    """Merge each row's overlapping or adjacent intervals into a sorted list of disjoint ``(start, end)`` spans."""
    starts, ends = (
        np.sort((row_indices.astype(np.int64) << 32) + bounds)
        for bounds in (starts, ends)
    )
    is_span_start = np.ones(len(starts), np.bool_)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts, ends = starts[is_span_start], ends[np.roll(is_span_start, -1)]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return list_array(spans, np.searchsorted(starts >> 32, np.arange(num_rows + 1)))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list independently, so that neighboring lists cannot affect floating-point rounding."""
    non_empty = np.diff(offsets) > 0
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty])
    sums = np.zeros(len(non_empty), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), np.bool_)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of integers. Rows that differ only in the last column never collide."""
    state = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        # The increment, shifts and multipliers come from SplitMix64.
        state += column.astype(np.uint64, copy=False) + np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            state ^= state >> np.uint64(shift)
            state *= np.uint64(multiplier)
        state ^= state >> np.uint64(31)
    return state
