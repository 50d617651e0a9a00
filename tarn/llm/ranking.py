"""Global ranks and counts for rows with many keys, such as one key per text position.

Exploding to one Spark row per key would cost several times the size of the key. Instead, each Arrow batch becomes a
*block*, whose keys are sorted, deduplicated and packed into one request per key range. One task sorts each range and
returns results in request order, so positions are never shuffled. Even a heavily skewed key is one entry per block.
Until the results are joined back, a block's rows are stored as one compressed blob that Spark never deserializes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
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
    slice_batch,
)
from tarn.llm.frames import MaterializedFrame, arrow_schema, session_settings
from tarn.session import limit_arrow_batch_size

KEYS_PER_RANGE = 500_000

_KEY_DTYPES = {"high": np.uint64, "low": np.uint32, "uses": np.uint32}
_KEYS_SCHEMA = "high binary, low binary, uses binary"
_BLOCKS_SCHEMA = f"block bigint, ranked binary, idle binary, {_KEYS_SCHEMA}"
_RESULT_TYPES = {
    "ranks": ("bigint", np.int64),
    "counts": ("bigint", np.int64),
    "leads": ("boolean", np.bool_),
}
_RANK_BITS_IN_RANGE = 24
# Each block is megabytes in size, and by default Parquet buffers 100 rows before its first page size check.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.enable.dictionary": "false",
    "parquet.compression.codec.zstd.level": "1",
}

Kernel = Callable[[pa.RecordBatch], Sequence]


class KeyedBatch(NamedTuple):
    """A batch's ``columns`` plus a list of 96-bit keys per row, split into 64 ``high`` bits and 32 ``low`` bits."""

    columns: Sequence
    offsets: np.ndarray
    high: np.ndarray
    low: np.ndarray | int = 0


def pack_rank_pair(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Losslessly pack two ranks into the ``high`` and ``low`` parts of one key."""
    return first << 16 | second >> 32, second.astype(np.uint32)


class Ranking:
    """Applies ``keys_of`` to each batch of ``rows`` and adds an array of per-key results for each of ``result_names``.

    - ``counts``: the number of occurrences of the key across all rows.
    - ``ranks``: 0 if the key occurs once, otherwise a number below 2^48 shared only by equal keys.
    - ``leads``: true for exactly one occurrence of the key.

    Rows with keys are *ranked*; rows without keys are *idle*. If ``rows`` is another ranking, its ranked rows are
    consumed in the same task that attaches their results. ``keys_of`` and all kernels must process rows independently.
    """

    def __init__(
        self,
        rows: DataFrame | Ranking,
        keys_of: Callable[[pa.RecordBatch], KeyedBatch],
        schema: str,
        *result_names: str,
    ) -> None:
        self._schema = ", ".join(
            [
                schema,
                *(f"{name} array<{_RESULT_TYPES[name][0]}>" for name in result_names),
            ]
        )
        self._wanted = result_names
        block_of = partial(
            _block, keys_of, arrow_schema(schema), arrow_schema(_BLOCKS_SCHEMA)
        )
        if isinstance(rows, Ranking):
            blocks = rows._per_block(block_of, _BLOCKS_SCHEMA)
        else:
            limit_arrow_batch_size(rows.sparkSession)
            blocks = rows.mapInArrow(partial(_iter_blocks, block_of), _BLOCKS_SCHEMA)
        with session_settings(blocks.sparkSession, _LARGE_ROW_PARQUET_OPTIONS):
            self._table = MaterializedFrame(blocks, key_bytes=F.sum(F.length("high")))
        self.keys = (self._table.observed["key_bytes"] or 0) // 8

    @property
    def rows(self) -> DataFrame:
        """All rows, with or without keys."""
        return self.map_rows(lambda batch: batch.columns, self._schema)

    def map_rows(self, kernel: Kernel, schema: str) -> DataFrame:
        """Apply ``kernel`` to all rows in batches. It must return the columns of ``schema`` in order."""
        return self.map_ranked(kernel, schema).unionByName(
            self.map_idle(kernel, schema)
        )

    def map_ranked(self, kernel: Kernel, schema: str) -> DataFrame:
        """Like :meth:`map_rows`, but only for rows with keys."""
        output_schema = arrow_schema(schema)
        return self._per_block(
            lambda _, batch: _apply_kernel(kernel, output_schema, batch), schema
        )

    def map_idle(self, kernel: Kernel, schema: str) -> DataFrame:
        """Like :meth:`map_rows`, but only for rows without keys."""
        output_schema = arrow_schema(schema)
        result_names = self._wanted

        def map_idle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in (
                _deserialize_rows(cell) for batch in batches for cell in batch["idle"]
            ):
                for name in result_names:
                    empty_lists = list_array(
                        np.empty(0, _RESULT_TYPES[name][1]),
                        np.zeros(len(rows) + 1, np.int32),
                    )
                    rows = rows.append_column(name, empty_lists)
                yield from _apply_kernel(kernel, output_schema, rows).to_batches()

        return (
            self._table.rows.select("idle")
            .dropna()
            .mapInArrow(map_idle_batches, schema)
        )

    def release(self) -> None:
        """Delete the materialized keys. Call this only after everything derived from them has been materialized."""
        self._table.release()

    def _per_block(
        self, func: Callable[[int, pa.RecordBatch], pa.Table], schema: str
    ) -> DataFrame:
        """Call ``func`` with each block's id and its ranked rows, with the result columns attached."""
        build_requests = partial(
            _build_rank_requests, math.ceil(self.keys / KEYS_PER_RANGE)
        )
        result_names = self._wanted

        def rank_range(range_requests: pa.Table) -> pa.Table:
            return _rank_key_range(range_requests, result_names)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            return func(
                block["block"][0].as_py(),
                _attach_rank_results(_deserialize_rows(block["ranked"][0]), responses),
            )

        sorted_keys = self._table.rows.filter("high IS NOT NULL").select(
            "block", *_KEY_DTYPES
        )
        requests = sorted_keys.mapInArrow(
            build_requests, f"block bigint, key_range bigint, {_KEYS_SCHEMA}"
        )
        response_schema = ", ".join(
            [
                "block bigint, key_range bigint",
                *(f"{name} binary" for name in result_names),
            ]
        )
        responses = requests.groupBy("key_range").applyInArrow(
            rank_range, response_schema
        )
        ranked_blocks = self._table.rows.filter("ranked IS NOT NULL").select(
            "block", "ranked"
        )
        return (
            ranked_blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _unique_keys(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct key, in key order, and the inverse indices."""
    order = np.argsort(high)
    is_run_start = run_start_mask(high[order])
    if (run_start_mask(low[order]) & ~is_run_start).any():
        order = np.lexsort((low, high))
        is_run_start = run_start_mask(high[order], low[order])
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], inverse


def _iter_blocks(
    block_of: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        yield from block_of(block, batch).to_batches()


def _block(
    keys_of: Callable,
    row_layout: pa.Schema,
    layout: pa.Schema,
    block: int,
    batch: pa.RecordBatch,
) -> pa.Table:
    """Pack a batch into one row: ranked rows with their key indices (``slots``), idle rows and sorted distinct keys."""
    parts = [keys_of(part) for part in slice_batch(batch)]
    rows = pa.Table.from_batches(
        pa.record_batch(list(part.columns), schema=row_layout) for part in parts
    )
    keys_per_row = np.concatenate([np.diff(part.offsets) for part in parts])
    low = np.concatenate(
        [np.broadcast_to(part.low, part.high.shape).astype(np.uint32) for part in parts]
    )
    # Hash the keys to spread them evenly across equal-width ranges. Distinct keys remain distinct.
    high = hash_rows(low, np.concatenate([part.high for part in parts]))
    record = {"block": block, "idle": _serialize_rows(rows.filter(keys_per_row == 0))}
    if len(high):
        unique_indices, slots = _unique_keys(high, low)
        ranked = rows.filter(keys_per_row > 0).append_column(
            "slots",
            list_array(slots, lengths_to_offsets(keys_per_row[keys_per_row > 0])),
        )
        keys = (
            high[unique_indices],
            low[unique_indices],
            np.bincount(slots).astype(np.uint32),
        )
        record |= {
            "ranked": _serialize_rows(ranked),
            **{name: values.tobytes() for name, values in zip(_KEY_DTYPES, keys)},
        }
    return pa.Table.from_pylist([record], layout)


def _serialize_rows(rows: pa.Table) -> bytes | None:
    """Serialize rows to a compressed Arrow IPC stream, or return None if there are no rows."""
    if not len(rows):
        return None
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_rows(cell: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        cell.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _apply_kernel(kernel: Kernel, layout: pa.Schema, batch: pa.RecordBatch) -> pa.Table:
    parts = (
        pa.record_batch(list(kernel(part)), schema=layout)
        for part in slice_batch(batch)
    )
    return pa.Table.from_batches(parts).combine_chunks()


def _build_rank_requests(
    key_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each block's sorted keys into one request per key range."""
    for batch in batches:
        keys, offsets = _unpack_keys(batch)
        block_ids = np.repeat(batch["block"].to_numpy(), np.diff(offsets))
        range_ids = ((keys[0] >> 32) * key_ranges >> 32).astype(np.int64)
        starts = np.flatnonzero(run_start_mask(block_ids, range_ids))
        payloads = [
            binary_array(values, np.append(starts, len(block_ids))) for values in keys
        ]
        yield pa.record_batch(
            [block_ids[starts], range_ids[starts], *payloads],
            ["block", "key_range", *_KEY_DTYPES],
        )


def _rank_key_range(requests: pa.Table, result_names: Sequence[str]) -> pa.Table:
    """Rank the keys of one range and return one response with per-key results for each request."""
    # Sort for determinism, so a retried task sets ``leads`` in the same blocks.
    requests = requests.sort_by("block")
    (high, low, block_counts), offsets = _unpack_keys(requests)
    unique_indices, inverse = _unique_keys(high, low)
    counts = np.bincount(inverse, block_counts).astype(np.int64)[inverse]
    first_rank = np.int64((requests["key_range"][0].as_py() << _RANK_BITS_IN_RANGE) + 1)
    results = {
        "counts": counts,
        "ranks": np.where(counts > 1, first_rank + inverse, 0),
        "leads": _indices_to_mask(unique_indices, inverse),
    }
    responses = requests.select(["block", "key_range"])
    for name in result_names:
        responses = responses.append_column(name, binary_array(results[name], offsets))
    return responses


def _attach_rank_results(rows: pa.RecordBatch, responses: pa.Table) -> pa.RecordBatch:
    """Append the per-key results for one block to its rows as list columns."""
    slots, offsets = flatten_lists(rows["slots"])
    responses, rows = responses.sort_by("key_range"), rows.drop_columns(["slots"])
    for name in (name for name in responses.column_names if name in _RESULT_TYPES):
        values = TextBuffer.of(responses[name]).data.view(_RESULT_TYPES[name][1])[slots]
        if name == "leads":
            values &= _indices_to_mask(np.unique(slots, return_index=True)[1], slots)
        rows = rows.append_column(name, list_array(values, offsets))
    return rows


def _indices_to_mask(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(indices, minlength=len(values)) > 0


def _unpack_keys(
    packed: pa.RecordBatch | pa.Table,
) -> tuple[list[np.ndarray], np.ndarray]:
    keys = [
        TextBuffer.of(packed[name]).data.view(dtype)
        for name, dtype in _KEY_DTYPES.items()
    ]
    return keys, TextBuffer.of(packed["high"]).offsets // 8
