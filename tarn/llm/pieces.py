"""SentencePiece encoding and decoding, with exact encoding of long documents distributed across tasks.

A segmentation is a path through a lattice, and the *state* at a chunk boundary is the piece that covers the character
there. For each chunk, a task scores the best path from every entry state to every exit state. The max-plus products of
these transfer matrices (:mod:`tarn.llm.max_plus`) give the boundary states of the best path through the whole document.
Once its entry and exit states are known, each chunk is backtracked independently.

For a unigram model this is the Viterbi path. A BPE model has no best path, but its output is the only segmentation in
which every pair of adjacent pieces re-encodes to the same two pieces. Transitions that violate this constraint score
negative infinity, so the only remaining path is the BPE encoding.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import accumulate, groupby, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tarn.errors import InvalidRequest
from tarn.llm.arrays import TextBuffer, flatten_lists, list_array
from tarn.llm.expressions import text_or_empty
from tarn.llm.fragments import FragmentEncoder, one_by_one, read_tokenizer_file
from tarn.llm.frames import MaterializedFrame, arrow_schema, column_udf, keeps_columns
from tarn.llm.max_plus import best_states

_SPACE_MARKER = "▁"
# Appending this protobuf fragment to a model disables its normalizer's add_dummy_prefix and remove_extra_whitespaces.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
_CHUNK_KEY = "row_no bigint, chunk_no int"
# A chunk is text[start:end]. The text includes enough overlap on both sides for any piece that covers a boundary.
_CHUNKS_SCHEMA = f"{_CHUNK_KEY}, text string, start int, end int"
_CHARS_PER_CALL = 4 << 20

State = tuple[int, int]


class _Lattice(NamedTuple):
    """The paths through a chunk from each of ``entries`` to each of ``exits``. All pass through ``waypoints``."""

    text: str
    entries: list[State]
    exits: list[State]
    waypoints: tuple[int, ...]

    def legs(self, entry: State, exit_state: State) -> Iterator[tuple[int, int]]:
        """Return the text spans between two states. Each span is segmented independently."""
        return pairwise((entry[1], *self.waypoints, exit_state[0]))

    def all_legs(self) -> list[tuple[int, int]]:
        """Return the distinct spans across all paths. Every path shares the long span between the waypoints."""
        return sorted(
            {
                span
                for endpoints in product(self.entries, self.exits)
                for span in self.legs(*endpoints)
            }
        )


@keeps_columns
def encode_pieces(
    documents: DataFrame, model: str | os.PathLike, *, chunk_chars: int = 16_384
) -> DataFrame:
    """Add ``ids``, the token ids that the sentencepiece library produces for the whole text with the ``model`` file.

    Texts longer than ``chunk_chars`` characters are split into chunks of that size and distributed across the cluster;
    the chunk size does not affect the ids. The model must be BPE or unigram, with byte fallback and no user-defined
    symbols. If two segmentations tie under a unigram model, either may be returned.

    Null or empty text produces no tokens. Rows are encoded independently, so null document ids and duplicate rows are
    allowed.
    """
    spark = documents.sparkSession
    model_proto = read_tokenizer_file(model)
    driver_model = _PieceModel(model_proto)
    if not driver_model.has_byte_fallback or chunk_chars < 2 * driver_model.longest:
        raise InvalidRequest(
            f"the model must have byte fallback, and chunk_chars be at least {2 * driver_model.longest}"
        )
    broadcast_model = spark.sparkContext.broadcast(model_proto)

    is_long = F.length(text_or_empty()) > chunk_chars
    encode_udf = column_udf(
        spark, lambda: _PieceModel(broadcast_model.value).encode_column, "array<int>"
    )
    encoded_short_df = documents.filter(~is_long).withColumn("ids", encode_udf("text"))
    long_df = MaterializedFrame(
        documents.filter(is_long).withColumn("row_no", F.monotonically_increasing_id())
    ).rows
    long_ids_df = _encode_long_texts(
        long_df.select("row_no", "text"),
        broadcast_model,
        chunk_chars,
        driver_model.size,
    )
    return encoded_short_df.unionByName(
        long_df.join(long_ids_df, "row_no").drop("row_no")
    )


def decode_pieces(rows: DataFrame, model: str | os.PathLike) -> DataFrame:
    """Decode the ``ids`` array into a new ``decoded`` column. Null and empty arrays decode to an empty string.

    The result is the original text as normalized by the model. SentencePiece represents a space as U+2581, so that
    character decodes to a space. An out-of-vocabulary id fails the job.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(
        read_tokenizer_file(model)
    )

    def make_decoder() -> Callable[[pa.Array], pa.Array]:
        return partial(
            _decode_batch, SentencePieceProcessor(model_proto=broadcast_model.value)
        )

    return rows.withColumn(
        "decoded", column_udf(rows.sparkSession, make_decoder, "string")("ids")
    )


def _decode_batch(processor: SentencePieceProcessor, column: pa.Array) -> pa.Array:
    ids, offsets = flatten_lists(column)
    return pa.array(
        [processor.decode(row.tolist()) or "" for row in np.split(ids, offsets[1:-1])],
        pa.string(),
    )


def _encode_long_texts(
    long_df: DataFrame, broadcast_model: Broadcast, chunk_chars: int, vocab_size: int
) -> DataFrame:
    """Encode texts that span multiple chunks and return ``(row_no, ids)``."""
    chunks_df = _map_batches_with_model(
        long_df,
        broadcast_model,
        partial(_split_into_chunks, chunk_chars),
        _CHUNKS_SCHEMA,
    ).repartition("row_no", "chunk_no")
    scored_df = MaterializedFrame(
        _map_batches_with_model(
            chunks_df,
            broadcast_model,
            _with_score_matrices,
            f"{_CHUNKS_SCHEMA}, matrix array<array<double>>",
        )
    ).rows
    grouped_matrices = scored_df.select("row_no", "chunk_no", "matrix").groupBy(
        "row_no"
    )
    states_df = grouped_matrices.applyInArrow(
        _path, f"{_CHUNK_KEY}, entry int, exit int"
    )
    resolved_df = scored_df.drop("matrix").join(states_df, ["row_no", "chunk_no"])
    # Token ids make up the largest shuffle, so use the narrowest integer type that fits the vocabulary.
    id_type = "smallint" if vocab_size <= 2**15 else "int"
    encoded_df = _map_batches_with_model(
        resolved_df,
        broadcast_model,
        _backtrack_chunks,
        f"{_CHUNK_KEY}, ids array<{id_type}>",
    )
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("chunk_no", "ids")),
        lambda a, b: a["chunk_no"] - b["chunk_no"],
    )
    return encoded_df.groupBy("row_no").agg(
        F.flatten(sorted_chunks["ids"]).cast("array<int>").alias("ids")
    )


def _map_batches_with_model(
    rows: DataFrame,
    broadcast_model: Broadcast,
    batch_fn: Callable[[_PieceModel, list], Iterator],
    schema: str,
) -> DataFrame:
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = None
        for batch in batches:
            model = model or _PieceModel(broadcast_model.value)
            yield pa.RecordBatch.from_pylist(
                list(batch_fn(model, batch.to_pylist())), output_schema
            )
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(map_partition, schema)


def _split_into_chunks(
    chunk_chars: int, model: _PieceModel, documents: list[dict]
) -> Iterator[dict]:
    for document in documents:
        text = model.normalized(document["text"])
        for chunk_no, start in enumerate(range(0, max(1, len(text)), chunk_chars)):
            end = min(start + chunk_chars, len(text))
            context_start = max(0, start - model.longest)
            metadata = {
                "row_no": document["row_no"],
                "chunk_no": chunk_no,
                "start": start - context_start,
                "end": end - context_start,
            }
            yield {**metadata, "text": text[context_start : end + model.longest]}


def _with_score_matrices(model: _PieceModel, chunks: list[dict]) -> Iterator[dict]:
    lattices = [
        model.lattice(chunk["text"], chunk["start"], chunk["end"]) for chunk in chunks
    ]
    for chunk, lattice, paths in zip(chunks, lattices, model.paths(lattices)):
        yield {
            **chunk,
            "matrix": np.reshape(
                [score for score, _ in paths], (len(lattice.entries), -1)
            ).tolist(),
        }


def _path(chunks: pa.Table) -> pa.Table:
    chunks = chunks.sort_by("chunk_no")
    states = pa.array(
        best_states([np.array(matrix) for matrix in chunks["matrix"].to_pylist()]),
        pa.int32(),
    )
    return (
        chunks.drop_columns("matrix")
        .append_column("entry", states[:-1])
        .append_column("exit", states[1:])
    )


def _backtrack_chunks(model: _PieceModel, chunks: list[dict]) -> Iterator[dict]:
    def build_pruned_lattice(chunk: dict) -> _Lattice:
        lattice = model.lattice(chunk["text"], chunk["start"], chunk["end"])
        return lattice._replace(
            entries=[lattice.entries[chunk["entry"]]],
            exits=[lattice.exits[chunk["exit"]]],
        )

    for chunk, [(_, ids)] in zip(
        chunks, model.paths(list(map(build_pruned_lattice, chunks)))
    ):
        yield {**chunk, "ids": ids}


class _PieceModel:
    """A SentencePiece model that separates normalization from segmentation so that substrings can be segmented."""

    def __init__(self, model_proto: bytes) -> None:
        self._whole = SentencePieceProcessor(model_proto=model_proto)
        self._part = SentencePieceProcessor(
            model_proto=model_proto + _PRESERVE_WHITESPACE_SPEC
        )
        piece_ids = list(range(self._part.get_piece_size()))
        self._pieces, self._scores = self._part.id_to_piece(piece_ids), np.array(
            self._part.get_score(piece_ids)
        )
        self._fragments = FragmentEncoder(
            partial(one_by_one, partial(self._part.encode, num_threads=1))
        )
        self._splits_words = not re.search(
            f"[^{_SPACE_MARKER}\n]{_SPACE_MARKER}", "\n".join(self._pieces)
        )
        self._merges = not self._has_lattice()
        self.size, self.longest = len(piece_ids), max(map(len, self._pieces))
        self.has_byte_fallback = self._part.is_byte(self._part.piece_to_id("<0x00>"))

    def normalized(self, text: str | None) -> str:
        """Apply the model's normalization to ``text``."""
        return self._whole.normalize(text or "")

    def encode_column(self, column: pa.Array) -> pa.Array:
        """Encode a column of complete texts into token ids."""
        return list_array(
            *self._segmented([self.normalized(text) for text in column.to_pylist()])
        )

    def lattice(self, text: str, start: int, end: int) -> _Lattice:
        """Build the lattice for ``text[start:end]``.

        If no piece spans two words, every path passes through the chunk's first and last word starts.
        """
        entries = self._states(text, start)
        exits = self._states(text, end)
        inner_text = text[
            (offset := max(entry_end for _, entry_end in entries)) : min(
                exit_start for exit_start, _ in exits
            )
        ]
        if not (
            first_word_match := self._splits_words
            and re.search(f"(?<=[^{_SPACE_MARKER}]){_SPACE_MARKER}", inner_text)
        ):
            return _Lattice(text, entries, exits, ())
        last_word_start = len(
            inner_text[: inner_text.rindex(_SPACE_MARKER)].rstrip(_SPACE_MARKER)
        )
        return _Lattice(
            text,
            entries,
            exits,
            (offset + first_word_match.start(), offset + last_word_start),
        )

    def paths(
        self, lattices: list[_Lattice]
    ) -> Iterator[list[tuple[float, np.ndarray]]]:
        """For each lattice, yield the best path's score and token ids for every (entry, exit) pair.

        A path excludes its entry piece and includes its exit piece.
        """
        spans_by_lattice = [lattice.all_legs() for lattice in lattices]
        cumulative_chars = list(
            accumulate(
                sum(end - start for start, end in spans) for spans in spans_by_lattice
            )
        )
        for _, indices in groupby(
            range(len(lattices)),
            lambda number: cumulative_chars[number] // _CHARS_PER_CALL,
        ):
            batch = [(lattices[i], spans_by_lattice[i]) for i in indices]
            ids, offsets = self._segmented(
                [
                    lattice.text[start:end]
                    for lattice, spans in batch
                    for start, end in spans
                ]
            )
            encoded_spans = iter(np.split(ids, offsets[1:-1]))
            for lattice, spans in batch:
                ids_by_span = dict(zip(spans, encoded_spans))
                yield [
                    self._joined(lattice, ids_by_span, *endpoints)
                    for endpoints in product(lattice.entries, lattice.exits)
                ]

    def _states(self, text: str, boundary: int) -> list[State]:
        """Return the span of each piece that can cover ``text[boundary]``, or an empty span at either end of the text."""
        if boundary in (0, len(text)):
            return [(boundary, boundary)]
        starts = range(max(0, boundary - self.longest + 1), boundary + 1)
        spans = (
            (start, end)
            for start in starts
            for end in range(boundary + 1, min(start + self.longest, len(text)) + 1)
        )
        return [
            (start, end)
            for start, end in spans
            if end - start == 1 or text[start:end] in self._ordinary
        ]

    def _joined(
        self, lattice: _Lattice, ids_by_span: dict, entry: State, exit_state: State
    ) -> tuple[float, np.ndarray]:
        text, (entry_start, start), (end, exit_end) = lattice.text, entry, exit_state
        inner_ids = np.concatenate(
            [ids_by_span[span] for span in lattice.legs(entry, exit_state)]
        )
        path_ids = np.concatenate(
            (inner_ids, np.array(self._ids_of(text[end:exit_end]), np.int32))
        )
        boundaries = [(entry_start, start, exit_end)]
        if len(inner_ids):
            boundaries = [
                (entry_start, start, start + self._length(inner_ids[0])),
                (end - self._length(inner_ids[-1]), end, exit_end),
            ]
        is_valid = all(
            self._stay_apart(text[left:middle], text[middle:right])
            for left, middle, right in boundaries
        )
        return self._scores[path_ids].sum() if is_valid else -np.inf, path_ids

    def _segmented(self, normalized_texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        texts = TextBuffer.of(pa.array(normalized_texts, pa.large_string()))
        marker = _SPACE_MARKER.encode()
        space_offsets = np.flatnonzero((texts.data == marker[0]) & self._splits_words)
        space_offsets = space_offsets[
            (texts.data[space_offsets + 1] == marker[1])
            & (texts.data[space_offsets + 2] == marker[2])
        ]
        return self._fragments.encode(
            texts,
            space_offsets[
                np.diff(space_offsets, prepend=-len(marker) - 1) != len(marker)
            ],
        )

    def _stay_apart(self, left: str, right: str) -> bool:
        return not self._merges or self._part.encode(left + right) == self._ids_of(
            left
        ) + self._ids_of(right)

    def _ids_of(self, piece: str) -> list[int]:
        """Return the id of a piece, or the byte fallback ids of an out-of-vocabulary character."""
        return (
            [self._ordinary[piece]]
            if piece in self._ordinary
            else self._part.encode(piece)
        )

    @cached_property
    def _ordinary(self) -> dict[str, int]:
        """Mapping from piece to id, excluding unknown, control, byte and unused pieces."""
        processor = self._part
        piece_ids = list(range(self.size))
        special_masks = [
            predicate(piece_ids)
            for predicate in (
                processor.is_unknown,
                processor.is_control,
                processor.is_byte,
                processor.is_unused,
            )
        ]
        return {
            self._pieces[piece_id]: piece_id
            for piece_id in np.flatnonzero(~np.any(special_masks, axis=0)).tolist()
        }

    def _length(self, number: np.integer) -> int:
        return 1 if self._part.is_byte(int(number)) else len(self._pieces[number])

    def _has_lattice(self) -> bool:
        """Return whether the model supports n-best encoding, which only unigram models do."""
        try:
            self._part.nbest_encode("a", nbest_size=2)
        except RuntimeError:
            return False
        return True
