"""Detect benchmark passages in a corpus to keep evaluation data out of the training set.

Uses word-level Wu-Manber matching; see "A Fast Algorithm for Multi-Pattern Searching" (Wu and Manber, 1994).
The corpus is scanned once per benchmark block. A single block requires no shuffle. For additional blocks, only the
hits are materialized, and they are joined back to the documents once, regardless of the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest
from tarn.llm.arrays import (
    TextBuffer,
    TokenizedTexts,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    merged_span_array,
)
from tarn.llm.frames import (
    ROW_KEY,
    SPANS_TYPE,
    MaterializedFrame,
    column_udf,
    join_on_row_key,
    keeps_columns,
    with_row_key,
)
from tarn.llm.spans import total_length, merge_spans

# Matches digits, lowercase letters and all non-ASCII bytes.
_WORD_BYTE = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_BLOCK_WORDS = 3
_LANE_WORDS = 256
_MATCH_SCHEMA = f"struct<n_words: bigint, spans: {SPANS_TYPE}, item_ids: array<string>>"


@keeps_columns
def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Search each document for every word window of ``benchmark``, which has ``item_id`` and ``text`` columns.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the entire item if it is shorter. Adds the columns ``n_words``,
    ``hit_spans`` (matched word ranges, zero-based and end-exclusive), ``n_hit`` (number of matched words),
    ``item_ids`` (matched item ids, as sorted strings) and ``contaminated`` (whether any word matched).

    The benchmark is broadcast in blocks of up to ``block_bytes``, or a single item if that is larger; the block size
    does not affect the result. Null and empty texts have no words in either input. Duplicate item ids are listed once,
    and items with a null id produce hits but are not listed. Texts are never truncated. Rows are searched
    independently, so null document ids and duplicate rows are allowed.
    """
    if window_words < 1:
        raise InvalidRequest("window_words must be positive")
    spark = documents.sparkSession
    blocks = map(
        spark.sparkContext.broadcast, _iter_benchmark_blocks(benchmark, block_bytes)
    )
    searched_df = documents.withColumn(
        "found", _match_block(spark, next(blocks), window_words)
    )
    hits = None
    for block in blocks:
        hits = _accumulate_hits(
            hits, documents, _match_block(spark, block, window_words)
        )
        block.destroy()
    if hits:
        searched_df = _with_stored_hits(searched_df, hits.rows)
    result_columns = {
        "n_words": F.col("found.n_words"),
        "hit_spans": F.col("found.spans"),
        "n_hit": total_length(F.col("found.spans")),
        "item_ids": F.sort_array(F.array_distinct("found.item_ids")),
        "contaminated": F.size("found.spans") > 0,
    }
    return searched_df.withColumns(result_columns).drop("found")


class _PatternTable:
    """Wu-Manber shift table and suffix hash buckets for the distinct windows of one length."""

    def __init__(self, windows: np.ndarray, items: np.ndarray) -> None:
        self.length = windows.shape[1]
        self._block = min(_BLOCK_WORDS, self.length)
        self._bits = min(24, (64 * len(windows)).bit_length())
        self._windows, pattern_ids = np.unique(windows, axis=0, return_inverse=True)
        self._items = items[np.argsort(pattern_ids.ravel())]
        self._item_offsets = lengths_to_offsets(np.bincount(pattern_ids.ravel()))

        word_ids = self._windows.ravel()
        starts = np.arange(len(self._windows)) * self.length
        self._shifts = np.full(
            1 << self._bits, min(self.length - self._block + 1, 255), np.uint8
        )
        for end in range(self._block, self.length + 1):
            self._shifts[self._block_hash(word_ids, starts + end)] = min(
                self.length - end, 255
            )
        keys = self._bucket_key(word_ids, starts + self.length)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def occurrences(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern id of every match in ``word_ids``."""
        ends = self._possible_ends(word_ids)
        keys = self._bucket_key(word_ids, ends)
        candidates = np.searchsorted(self._keys, keys)
        bucket_ends = np.searchsorted(self._keys, keys, "right")
        matched_ids = np.full(len(ends), -1)
        pending = np.flatnonzero(candidates < bucket_ends)
        while len(pending):
            pattern_ids = self._bucketed[candidates[pending]]
            is_match = (
                word_ids[ends[pending, None] + np.arange(-self.length, 0)]
                == self._windows[pattern_ids]
            ).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            candidates[pending] += 1
            pending = pending[~is_match & (candidates[pending] < bucket_ends[pending])]
        return ends[matched_ids >= 0] - self.length, matched_ids[matched_ids >= 0]

    def items_of(self, text_indices: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Return ``text_index << 32 | item_index`` for every item that contains a pattern matched in a text."""
        text_indices, pattern_ids = np.divmod(
            np.unique(text_indices << 32 | pattern_ids), 1 << 32
        )
        counts = np.diff(self._item_offsets)[pattern_ids]
        return (
            np.repeat(text_indices, counts) << 32
            | self._items[concat_ranges(self._item_offsets[pattern_ids], counts)]
        )

    def _possible_ends(self, word_ids: np.ndarray) -> np.ndarray:
        """Return candidate end positions (shift 0). The scan is vectorized, with one cursor per fixed-size lane."""
        cursors = np.arange(self.length, len(word_ids) + 1, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(word_ids) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hash(word_ids, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidate_ends)

    def _bucket_key(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack each window's suffix hash (its bucket) and prefix hash (its order within the bucket) into one key."""
        return self._block_hash(word_ids, ends) << self._bits | self._block_hash(
            word_ids, ends - self.length + self._block
        )

    def _block_hash(self, word_ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        state = np.zeros(len(ends), np.uint64)
        for offset in range(1, self._block + 1):
            state = (state + word_ids[ends - offset].astype(np.uint64)) * np.uint64(
                0x9E3779B97F4A7C15
            )
        return (state >> np.uint64(64 - self._bits)).astype(np.int64)


class _BenchmarkMatcher:
    """Matcher for one benchmark block. Short items use separate tables so they do not reduce the others' shifts."""

    def __init__(self, items: pa.RecordBatch, window_words: int) -> None:
        words = TokenizedTexts.of(TextBuffer.of(items["text"]), _WORD_BYTE)
        self._item_ids = items["item_id"]
        self._vocabulary = words.vocabulary
        self._patterns = []
        word_counts = np.diff(words.offsets)
        window_lengths = np.minimum(word_counts, window_words)
        for length in np.unique(window_lengths[window_lengths > 0]):
            item_indices = np.flatnonzero(window_lengths == length)
            window_counts = word_counts[item_indices] - length + 1
            windows = words.codes[
                concat_ranges(words.offsets[item_indices], window_counts)[:, None]
                + np.arange(length)
            ]
            self._patterns.append(
                _PatternTable(windows, np.repeat(item_indices, window_counts))
            )

    def __call__(self, column: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(TextBuffer.of(column), _WORD_BYTE)
        word_ids = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        hits = [np.empty((3, 0), np.int64)]
        text_item_pairs = [np.empty(0, np.int64)]
        for table in self._patterns:
            starts, pattern_ids = table.occurrences(word_ids)
            text_indices = np.searchsorted(words.offsets, starts, "right") - 1
            in_bounds = starts + table.length <= words.offsets[text_indices + 1]
            text_indices, starts = (
                text_indices[in_bounds],
                (starts - words.offsets[text_indices])[in_bounds],
            )
            hits.append(np.array([text_indices, starts, starts + table.length]))
            text_item_pairs.append(table.items_of(text_indices, pattern_ids[in_bounds]))
        text_indices, item_indices = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        item_ids = self._item_ids.take(item_indices)
        offsets = np.searchsorted(
            text_indices[item_ids.is_valid().to_numpy(False)],
            np.arange(len(column) + 1),
        )
        spans = merged_span_array(*np.concatenate(hits, axis=1), len(column))
        fields = [
            pa.array(np.diff(words.offsets)),
            spans,
            list_array(item_ids.drop_null(), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["n_words", "spans", "item_ids"])


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield benchmark items in blocks of bounded size, or a single empty block if there are no items."""
    schema = pa.schema({"item_id": pa.string(), "text": pa.string()})
    items = []
    buffered_bytes = 0
    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).filter("text <> ''")
    for item in items_df.withColumn(
        "size", F.octet_length(F.concat_ws("", "item_id", "text"))
    ).toLocalIterator():
        if items and buffered_bytes + item.size > block_bytes:
            yield pa.RecordBatch.from_pylist(items, schema)
            items, buffered_bytes = [], 0
        items.append(item.asDict())
        buffered_bytes += item.size
    yield pa.RecordBatch.from_pylist(items, schema)


def _match_block(spark: SparkSession, block: Broadcast, window_words: int) -> Column:
    return column_udf(
        spark, lambda: _BenchmarkMatcher(block.value, window_words), _MATCH_SCHEMA
    )("text")


def _accumulate_hits(
    previous_hits: MaterializedFrame | None, documents: DataFrame, matches: Column
) -> MaterializedFrame:
    """Merge ``matches`` with ``previous_hits`` by row key, materialize the result and release the previous table."""
    matched_df = (
        with_row_key(documents)
        .withColumn("found", matches)
        .filter("size(found.spans) > 0")
    )
    hits_df = matched_df.select(*ROW_KEY, "found.spans", "found.item_ids")
    # Identical texts produce identical hits, so each collected set holds at most two arrays.
    aggregations = (
        F.flatten(F.collect_set(name)).alias(name) for name in ("spans", "item_ids")
    )
    merged_df = (
        (hits_df.unionByName(previous_hits.rows) if previous_hits else hits_df)
        .groupBy(*ROW_KEY)
        .agg(*aggregations)
    )
    materialized = MaterializedFrame(
        merged_df.withColumns(
            {
                "spans": merge_spans(F.col("spans")),
                "item_ids": F.array_distinct("item_ids"),
            }
        )
    )
    if previous_hits:
        previous_hits.release()
    return materialized


def _with_stored_hits(searched_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Merge the materialized hits into the ``found`` column of ``searched_df``."""

    def concat_hits(name: str) -> Column:
        return F.concat(F.col("found")[name], F.coalesce(name, F.array()))

    merged_hits = (
        F.col("found")
        .withField("spans", merge_spans(concat_hits("spans")))
        .withField("item_ids", concat_hits("item_ids"))
    )
    return (
        join_on_row_key(with_row_key(searched_df), hits_df, "left")
        .withColumn("found", merged_hits)
        .select(*searched_df.columns)
    )
