"""Passage deduplication using a sliding window of sentences.

Implements the deduplication from Raffel et al., "Exploring the Limits of Transfer Learning with a Unified Text-to-Text
Transformer" (JMLR 2020): only the first occurrence in the corpus of each span of consecutive sentences is kept.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest
from tarn.llm.arrays import (
    TextBuffer,
    TokenizedTexts,
    run_start_mask,
    hash_rows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from tarn.llm.frames import (
    NON_SPACE,
    ROW_KEY,
    ROW_KEY_SCHEMA,
    MaterializedFrame,
    keeps_columns,
    map_batches,
    with_row_key,
)
from tarn.llm.spans import bytes_outside_spans, merge_spans, with_removed_spans
from tarn.operators.keyed import join_lookup

_SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]*$"""
_FINGERPRINT_COLUMNS = ["hash", "check"]
_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int, hash bigint, check int"


@keeps_columns
def remove_repeated_sentences(
    documents: DataFrame,
    *,
    sentences: int = 3,
    min_words: int = 20,
    enough_words: int = 30,
) -> DataFrame:
    """Add ``deduplicated``, the text with duplicate sentence spans removed, and their offsets as ``removed_spans``.

    Words are split on ASCII whitespace. A sentence ends at a word with terminal punctuation or at the end of a line.
    Every window of ``sentences`` sentences with at least ``min_words`` words is a span. So are the shortest windows
    starting or ending at each sentence that reach either both ``sentences`` and ``min_words``, or ``enough_words``.
    A duplicate passage of that size is therefore removed entirely, while short sentences that match by chance are kept.

    Spans are compared by a 96-bit hash of their words, ignoring the amount of whitespace and ASCII case. The occurrence
    with the lowest ``doc_id``, then the lowest offset, is kept, so duplicates within a document are also removed.
    ``removed_spans`` are UTF-8 byte offsets, end exclusive, and include each sentence's trailing whitespace.

    Null and empty texts pass through, and texts are processed in full regardless of length. Null ids sort first. Rows
    with the same id and text count as one document and get the same result; texts that share an id are ordered by hash.
    """
    if sentences < 1 or not 1 <= min_words <= enough_words:
        raise InvalidRequest(
            "sentences and min_words must be positive, and enough_words at least min_words"
        )
    keyed = with_row_key(documents)
    kernel = partial(_fingerprint_spans, sentences, min_words, enough_words)
    spans = MaterializedFrame(
        map_batches(keyed.select(*ROW_KEY, "text"), kernel, _SCHEMA)
    )

    # Most spans are unique, so filter them out by count before comparing positions.
    duplicate_fingerprints = (
        spans.rows.groupBy(*_FINGERPRINT_COLUMNS).count().filter("count > 1")
    )
    occurrences = MaterializedFrame(
        join_lookup(spans.rows, duplicate_fingerprints, _FINGERPRINT_COLUMNS, "semi")
    )
    spans.release()

    position = F.struct(*ROW_KEY, "start")
    first_occurrences = occurrences.rows.groupBy(*_FINGERPRINT_COLUMNS).agg(
        F.min(position).alias("first")
    )
    duplicates = join_lookup(
        occurrences.rows, first_occurrences, _FINGERPRINT_COLUMNS
    ).filter(position != F.col("first"))
    spans_by_doc = duplicates.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    removed_spans = MaterializedFrame(
        spans_by_doc.select(
            *ROW_KEY, merge_spans(F.col("spans")).alias("removed_spans")
        )
    )
    occurrences.release()

    remaining_text = bytes_outside_spans(F.col("text"), F.col("removed_spans")).cast(
        "string"
    )
    return with_removed_spans(keyed, removed_spans.rows).withColumn(
        "deduplicated", F.when(F.col("text").isNotNull(), remaining_text)
    )


def _fingerprint_spans(
    sentences: int, min_words: int, enough_words: int, batch: pa.RecordBatch
) -> list:
    texts = TextBuffer.of(batch["text"])
    words = TokenizedTexts.of(texts, NON_SPACE.encode())
    sentence_bounds = _sentence_bounds(texts, words)
    window_starts, window_ends, doc_indices = _sentence_windows(
        sentence_bounds, words.offsets, sentences, min_words, enough_words
    )

    sentence_hashes = _sequence_hashes(words.hashes(), sentence_bounds)
    fingerprints = _sequence_hashes(
        sentence_hashes[concat_ranges(window_starts, window_ends - window_starts)],
        lengths_to_offsets(window_ends - window_starts),
    )
    byte_offsets = np.append(words.starts, len(texts.data))[sentence_bounds]
    starts = byte_offsets[window_starts]
    ends = np.minimum(byte_offsets[window_ends], texts.offsets[doc_indices + 1])
    return [
        *(batch[name].take(doc_indices) for name in ROW_KEY),
        *(
            (offsets - texts.offsets[doc_indices]).astype(np.int32)
            for offsets in (starts, ends)
        ),
        fingerprints.view(np.int64),
        sentence_hashes[window_starts].astype(np.int32),
    ]


def _sentence_windows(
    sentence_bounds: np.ndarray,
    text_bounds: np.ndarray,
    sentences: int,
    min_words: int,
    enough_words: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct window's start and exclusive end sentence, and document index. Bounds are word offsets."""
    start_indices = np.arange(len(sentence_bounds) - 1)
    end_indices = np.arange(1, len(sentence_bounds))

    def find_ends(num_words: int) -> np.ndarray:
        return np.searchsorted(sentence_bounds, sentence_bounds[:-1] + num_words)

    def find_starts(num_words: int) -> np.ndarray:
        return (
            np.searchsorted(sentence_bounds, sentence_bounds[1:] - num_words, "right")
            - 1
        )

    full_ends = np.maximum(start_indices + sentences, find_ends(min_words))
    shortest_ends = np.minimum(full_ends, find_ends(enough_words))
    shortest_starts = np.maximum(
        np.minimum(end_indices - sentences, find_starts(min_words)),
        find_starts(enough_words),
    )
    starts = np.concatenate([start_indices, start_indices, shortest_starts])
    ends = np.concatenate([full_ends, shortest_ends, end_indices])

    doc_offsets = np.searchsorted(sentence_bounds, text_bounds)
    doc_indices = np.tile(parent_indices(doc_offsets), 3)
    valid_indices = np.flatnonzero(
        (starts >= doc_offsets[doc_indices]) & (ends <= doc_offsets[doc_indices + 1])
    )
    sorted_indices = valid_indices[
        np.lexsort((ends[valid_indices], starts[valid_indices]))
    ]
    unique_indices = sorted_indices[
        run_start_mask(starts[sorted_indices], ends[sorted_indices])
    ]
    return starts[unique_indices], ends[unique_indices], doc_indices[unique_indices]


def _sentence_bounds(texts: TextBuffer, words: TokenizedTexts) -> np.ndarray:
    """Return the sentence boundaries as word offsets."""
    is_boundary = np.ones(len(words.codes) + 1, np.bool_)
    is_boundary[1:] = pc.match_substring_regex(
        words.vocabulary, _SENTENCE_END
    ).to_numpy(zero_copy_only=False)[words.codes]
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(texts.data == ord("\n")))
    ] = True
    is_boundary[words.offsets] = True
    return np.flatnonzero(is_boundary)


def _sequence_hashes(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return segment_sums(
        hash_rows(np.arange(len(hashes)) - offsets[parent_indices(offsets)], hashes),
        offsets,
    )
