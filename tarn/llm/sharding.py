"""Shards of nearly equal size, cut by splitters that are chosen from a size-weighted sample. Built-in functions only.

Records are ordered by a hash of their text and then by id, which mixes the sources and puts copies side by side. The
splitters cut that order into many more ranges than shards. Every range is weighed exactly, the overfull ones are
sampled and cut again, and consecutive ranges are then packed into shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest
from tarn.llm.expressions import (
    collection_literal,
    text_or_empty,
    with_columns_computed_once,
)
from tarn.llm.frames import (
    MIN_LONG,
    ROW_KEY,
    MaterializedFrame,
    keeps_columns,
    with_row_key,
)

_SORT_KEY = ["row_hash", "row_id"]
_MAX_RANGE_SIZE_FACTOR = 2

Splitter = tuple[int, int]


@keeps_columns
def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    row_bytes: int = 8,
    ranges_per_shard: int = 128,
    samples_per_range: int = 8,
    max_range_bytes: int = 1 << 30,
) -> DataFrame:
    """Add each document's ``size``, its ``shard`` from 0, and its ``slot``, which counts from 0 within the shard.

    The size is the text's UTF-8 bytes plus ``row_bytes``; a null or empty text has only the latter. A shard differs
    from the mean by at most its ``2 / ranges_per_shard`` part plus the largest document, so shards stay empty only if
    there are too few documents or a very long one outweighs a shard. Copies of a text stay in one shard unless they
    overfill a range, and are then divided by id. A null id orders first. Rows that are equal in id and text all get a
    slot, next to each other in one shard, and count as one document in the bound above.

    The result depends on the rows alone, not on their partitioning. No task sorts more than a range, and the calling
    process holds one row per range. Large shards get more ranges, of about ``max_range_bytes`` each, so that a task's
    work does not grow with the corpus.
    """
    if min(shards, row_bytes, ranges_per_shard, samples_per_range, max_range_bytes) < 1:
        raise InvalidRequest(
            "the numbers of shards, ranges, samples and bytes must all be positive"
        )
    records = with_row_key(documents).withColumn(
        "size", F.octet_length(text_or_empty()).cast("bigint") + row_bytes
    )
    keys = MaterializedFrame(records.select(*_SORT_KEY, "size"), bytes=F.sum("size"))
    total = keys.observed["bytes"] or 0
    range_bytes = min(total / (shards * ranges_per_shard), max_range_bytes)
    splitters, loads = (
        _compute_splitters(keys.rows, range_bytes, samples_per_range)
        if total
        else ([], [])
    )
    keys.release()

    packing = collection_literal(
        _packed(loads, len(splitters) + 1, shards, total),
        "array<struct<shard: int, slot: bigint>>",
    )
    target = F.get(packing, "key_range")
    place = F.row_number().over(Window.partitionBy("key_range").orderBy(*_SORT_KEY))
    placed = _with_key_range(records, splitters).withColumns(
        {"shard": target["shard"], "slot": target["slot"] + place - 1}
    )
    return placed.drop("key_range", *ROW_KEY)


def write_shards(documents: DataFrame, path: str, shards: int, **options: int) -> None:
    """Write the result of :func:`assign_shards` to a new Parquet table with one folder per shard."""
    assign_shards(documents, shards, **options).write.partitionBy("shard").parquet(path)


def _compute_splitters(
    keys: DataFrame, range_bytes: float, samples_per_range: int
) -> tuple[list[Splitter], list[Row]]:
    """Splitters that leave no range overfull if it can be divided, and what the ranges between them hold."""
    first_cuts = _sample_splitters(
        _with_key_range(keys, []), range_bytes, samples_per_range, seed=0
    )
    splitters = sorted({(text_hash, MIN_LONG) for text_hash, _ in first_cuts})
    while True:
        ranged = _with_key_range(keys, splitters)
        measures = ranged.groupBy("key_range").agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("bytes"),
            F.max("size").alias("largest"),
            F.min(F.struct(*_SORT_KEY)).alias("least"),
            F.max(F.struct(*_SORT_KEY)).alias("greatest"),
        )
        loads = sorted(measures.collect(), key=lambda load: load.key_range)
        divisible = (load for load in loads if load.least != load.greatest)
        overfull = [
            load
            for load in divisible
            if load.bytes - load.largest > _MAX_RANGE_SIZE_FACTOR * range_bytes
        ]
        if not overfull:
            return splitters, loads
        numbers = {load.key_range for load in overfull}
        is_overfull = collection_literal(
            [number in numbers for number in range(len(splitters) + 1)],
            "array<boolean>",
        )
        cuts = _sample_splitters(
            ranged.filter(F.get(is_overfull, "key_range")),
            range_bytes,
            samples_per_range,
            len(splitters),
        )
        # A cut before its last record makes every overfull range shrink, whatever the sample holds.
        splitters = sorted(
            {*splitters, *cuts, *(tuple(load.greatest) for load in overfull)}
        )


def _sample_splitters(
    ranged: DataFrame, range_bytes: float, samples_per_range: int, seed: int
) -> list[Splitter]:
    """The keys at which the estimated size of each range passes another ``range_bytes``.

    A record is drawn with a chance in proportion to its size, and then stands for the bytes between two draws.
    """
    step = range_bytes / samples_per_range
    draw = F.xxhash64(*_SORT_KEY, F.lit(seed)) / 2.0**64 + 0.5
    drawn = ranged.filter(draw * step < F.col("size")).groupBy("key_range", *_SORT_KEY)
    sample = drawn.agg(F.sum(F.greatest(F.col("size"), F.lit(step))).alias("weight"))
    upto = F.sum("weight").over(Window.partitionBy("key_range").orderBy(*_SORT_KEY))
    passes = F.floor(upto / range_bytes) > F.floor(
        (upto - F.col("weight")) / range_bytes
    )
    return [
        tuple(cut)
        for cut in sample.withColumn("passes", passes)
        .filter("passes")
        .select(*_SORT_KEY)
        .collect()
    ]


def _with_key_range(records: DataFrame, splitters: Sequence[Splitter]) -> DataFrame:
    """Add ``key_range``, the number of splitters at or below the record's key, by binary search."""
    listed = [dict(zip(_SORT_KEY, splitter)) for splitter in splitters]
    bounds = collection_literal(
        listed, "array<struct<row_hash: bigint, row_id: bigint>>"
    )
    strides = collection_literal(
        [1 << bit for bit in reversed(range(len(splitters).bit_length()))], "array<int>"
    )

    def advanced(passed: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, passed + stride - 1) <= F.struct(*_SORT_KEY), passed + stride
        ).otherwise(passed)

    return with_columns_computed_once(
        records, key_range=F.aggregate(strides, F.lit(0), advanced)
    )


def _packed(
    loads: Sequence[Row], key_ranges: int, shards: int, total: int
) -> list[dict[str, int] | None]:
    """For each range, the shard in which its middle byte lies, and the slot of its first record."""
    packing = [None] * key_ranges
    filled = [0] * shards
    offset = 0
    for load in loads:
        shard = (offset + load.bytes // 2) * shards // total
        packing[load.key_range] = {"shard": shard, "slot": filled[shard]}
        filled[shard] += load.rows
        offset += load.bytes
    return packing
