"""Tokenize a corpus into seekable compressed files (:mod:`tarn.llm.seekable`) and read documents back.

Each task writes one uniquely named file. A file is part of the dataset only if it is listed in the adjacent Parquet
table ``manifest``. Spark commits that table, so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

import json
import math
import os
import re
import uuid
from collections.abc import Callable, Collection, Iterator
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tarn.errors import InvalidRequest, typed_errors
from tarn.llm.arrays import (
    TextBuffer,
    binary_array,
    run_start_mask,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from tarn.llm.expressions import collection_literal
from tarn.llm.fragments import FragmentEncoder, one_by_one, read_tokenizer_file
from tarn.llm.frames import arrow_schema, select_id_and_text
from tarn.llm.seekable import TokenFile, TokenFileWriter
from tarn.session import limit_arrow_batch_size

_MANIFEST_SCHEMA = "part int, file string, documents bigint, tokens bigint, least_doc_id bigint, greatest_doc_id bigint"
_ROW_BYTES = 16
_MIN_FILE_BYTES = 1 << 20
_TOKENS_PER_BATCH = 1 << 20
_PUNCTUATION = b".,;:!?\n"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str | os.PathLike,
    *,
    end_id: int,
    frame_bytes: int = 64 << 10,
    text_bytes_per_file: int = 128 << 20,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new dataset in ascending ``doc_id`` order.

    ``tokenizer`` is the path to a ``tokenizers`` JSON file. No special tokens are added, and truncation and padding
    are disabled; a special token that appears literally in the text is encoded as its id. ``path`` must be accessible
    to all executors on a file system that Arrow supports. Token ids use two bytes if they all fit, otherwise four.

    Null or empty text produces only ``end_id``, and a document is never split across frames. Null ``doc_id`` values
    sort first. Rows with a duplicate ``doc_id`` are all written, ordered by text length and then text hash, so even a
    heavily skewed id is spread across files. Other columns are ignored, and empty input produces no token files.
    """
    if not 0 <= end_id < 2**31 or min(frame_bytes, text_bytes_per_file) < 1:
        raise InvalidRequest(
            "end_id must fit 31 bits, and frame_bytes and text_bytes_per_file be positive"
        )
    spark = documents.sparkSession
    limit_arrow_batch_size(spark)
    definition = spark.sparkContext.broadcast(read_tokenizer_file(tokenizer))
    texts = select_id_and_text(documents).selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )
    total_bytes = texts.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_FILE_BYTES
    )
    num_files = max(1, parallelism, math.ceil(total_bytes / text_bytes_per_file))

    sort_keys = "doc_id", F.octet_length("text"), F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(num_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    write = partial(
        _write_file,
        _qualify_path(spark, path),
        definition,
        end_id,
        frame_bytes,
        arrow_schema(_MANIFEST_SCHEMA),
    )
    with typed_errors(f"writing token files to {path}"):
        sorted_texts.mapInArrow(write, _MANIFEST_SCHEMA).write.parquet(
            f"{path}/manifest"
        )


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for each document in a dataset, optionally filtered by ``doc_ids``.

    ``start`` is the document's token offset in the dataset. ``ids`` is an array or, if ``packed``, a binary value of
    little-endian unsigned 32-bit integers. Only files and frames containing a requested document are read, and each
    frame's checksum is verified. Unknown document ids are ignored.
    """
    with typed_errors(f"reading token files from {path}"):
        manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    # An unpartitioned window is fine here because the manifest has only one row per file.
    files = manifest.withColumn(
        "start", F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    )
    if doc_ids is not None:
        doc_ids = sorted(map(int, doc_ids))
        min_id = F.col("least_doc_id")
        max_id = F.col("greatest_doc_id")
        files = files.filter(
            F.exists(
                collection_literal(doc_ids, "array<bigint>"),
                lambda doc_id: doc_id.between(min_id, max_id),
            )
        )
    read = partial(_read_files, _qualify_path(spark, path), doc_ids, packed)
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return files.repartition(max(1, files.count())).mapInArrow(read, schema)


class _Encoder:
    """Wrapper for a ``tokenizers`` tokenizer that deduplicates fragments where doing so cannot change the token ids."""

    def __init__(self, definition: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        config = json.loads(definition)
        self.greatest_id = max(vocabulary.values())
        self._splits_words = _splits_words(config)
        self._special_starts = [
            token.content.encode()[0]
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        encode_batch = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        encode = partial(
            one_by_one,
            lambda strings: (encoding.ids for encoding in encode_batch(strings)),
        )
        if self._splits_words and _is_byte_level(config):
            widths = np.bincount(
                list(vocabulary.values()), list(map(len, vocabulary))
            ).astype(np.int64)
            encode = partial(_encode_concatenated, encode, widths, self._special_starts)
        self._fragments = FragmentEncoder(encode)

    def __call__(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        boundaries = (
            _word_boundaries(texts.data, self._special_starts)
            if self._splits_words
            else texts.offsets
        )
        return self._fragments.encode(texts, boundaries)


def _splits_words(definition: dict) -> bool:
    """Return whether the tokenizer splits on the standard byte-level regex and no other rule spans those splits."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or {*token["content"].encode()} & {*_PUNCTUATION, 0x20}
            for token in definition.get("added_tokens", ())
        )
    )


def _is_byte_level(definition: dict) -> bool:
    """Return whether any text encodes to vocabulary tokens with exactly one character per input byte."""
    model = definition["model"]
    return (
        model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(
            token["content"].isascii() for token in definition.get("added_tokens", ())
        )
    )


def _encode_concatenated(
    encode: Callable, widths: np.ndarray, special_starts: list[int], fragments: pa.Array
) -> pa.Array:
    """Return each fragment's token ids, concatenating fragments to amortize the tokenizer's per-string overhead.

    Fragments are joined only where the tokenizer will split them again. The token byte lengths in ``widths`` are used
    to map tokens back to their fragments.
    """
    data, offsets = TextBuffer.of(fragments)
    starts = offsets[:-1]
    is_word = (data[starts] == 0x20) & (np.diff(offsets) > 1)
    joins_previous = (
        is_word & (starts > 0) & np.isin(starts, _word_boundaries(data, special_starts))
    )
    token_ids, _ = flatten_lists(
        encode(TextBuffer(data, offsets[np.append(~joins_previous, True)]).strings())
    )
    return list_array(
        token_ids, np.searchsorted(lengths_to_offsets(widths[token_ids]), offsets)
    )


def _word_boundaries(data: np.ndarray, special_starts: list[int]) -> np.ndarray:
    """Return the offsets where the byte-level regex always splits.

    These are before a word's leading space, and between an ASCII letter and punctuation.
    """
    is_word_start, is_letter, is_punctuation = np.zeros((3, 256), np.bool_)
    is_word_start[0x21:] = True
    # Special tokens do not start a word. Nor does non-ASCII whitespace, which begins with one of these four bytes.
    is_word_start[[0xC2, 0xE1, 0xE2, 0xE3, *special_starts]] = False
    is_letter[[byte for byte in range(128) if chr(byte).isalpha()]] = True
    is_punctuation[list(_PUNCTUATION)] = True
    spaces = np.flatnonzero(data[:-1] == 0x20)
    punctuation = np.flatnonzero(is_punctuation[data[1:]]) + 1
    return np.concatenate(
        (
            spaces[is_word_start[data[spaces + 1]]],
            punctuation[is_letter[data[punctuation - 1]]],
        )
    )


def _write_file(
    folder: str,
    definition: Broadcast,
    end_id: int,
    frame_bytes: int,
    manifest: pa.Schema,
    batches: Iterator,
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    encoder = _Encoder(definition.value)
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.zst"
    doc_ids = []
    token_count = 0
    filesystem, base_path = fs.FileSystem.from_uri(folder)
    with filesystem.open_output_stream(
        f"{base_path}/{file_name}", compression=None
    ) as stream:
        writer = TokenFileWriter(
            stream, 2 if max(encoder.greatest_id, end_id) < 2**16 else 4, frame_bytes
        )
        for batch in chain([first_batch], batches):
            token_ids, offsets = encoder(TextBuffer.of(batch["text"]))
            # Copy the column, since a reference to it would keep all of the batch's text in memory.
            doc_ids.append(batch["doc_id"].take(np.arange(len(batch))))
            writer.append(
                doc_ids[-1],
                np.insert(token_ids, offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )
            token_count += len(token_ids) + len(batch)
        writer.finish()
    all_doc_ids = pa.chunked_array(doc_ids)
    entry = (
        partition_id,
        file_name,
        len(all_doc_ids),
        token_count,
        pc.min(all_doc_ids).as_py(),
        pc.max(all_doc_ids).as_py(),
    )
    yield pa.record_batch([[value] for value in entry], schema=manifest)


def _read_files(
    folder: str, doc_ids: list[int] | None, packed: bool, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = fs.FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{base_path}/{entry['file']}") as stream:
            file = TokenFile(stream)
            doc_indices = np.arange(len(file.doc_ids))
            if doc_ids is not None:
                doc_indices = doc_indices[
                    pc.is_in(file.doc_ids, pa.array(doc_ids, pa.int64())).to_numpy(
                        zero_copy_only=False
                    )
                ]
            lengths, documents = np.diff(file.offsets), file.documents(doc_indices)
            batch_starts = np.flatnonzero(
                run_start_mask(np.cumsum(lengths[doc_indices]) // _TOKENS_PER_BATCH)
            )
            for indices in np.split(doc_indices, batch_starts)[1:]:
                token_ids = np.concatenate(
                    list(islice(documents, len(indices)))
                ).astype("<i4")
                ids_column = (binary_array if packed else list_array)(
                    token_ids, lengths_to_offsets(lengths[indices])
                )
                columns = [
                    file.doc_ids.take(indices),
                    entry["start"] + file.offsets[indices],
                    lengths[indices],
                    ids_column,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` with Spark's Hadoop configuration and return a fully qualified URI that Arrow can open."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()
    )
    return re.sub(
        "^s3a:", "s3:", filesystem.makeQualified(hadoop_path).toUri().toASCIIString()
    )
