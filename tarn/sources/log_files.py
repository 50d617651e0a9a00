"""Read Spark event logs from ``spark.eventLog.dir``, uncompressed or compressed with zstd, lz4 or snappy.

A log is one file ``<log id>``, or a folder ``eventlog_v2_<log id>`` of rolled files ``events_<n>_<log id>``. Compressed
files have a codec suffix, followed by ``.inprogress`` on an unfinished single file and ``.compact`` on a compacted one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest
from tarn.session import limit_arrow_batch_size, materialize_observed
from tarn.sources import log_codecs

# Compressed files are not splittable. Above this size, one task streams the file and its lines are repartitioned.
UNSPLIT_BYTES = 32 << 20
# 1,000 files of up to this size fit within Spark's default partition size of 128 MB.
SMALL_FILE_BYTES = 128 << 10
SMALL_FILES_PER_TASK = 1000
# Maximum number of changed files to read by explicit path; above it the folder is listed again and filtered.
MAX_NAMED_FILES = 100_000
# Spark resolves a few explicit paths on the driver. Beyond that, each needs a task, as costly as listing hundreds of files.
_NAMED_WITHOUT_TASKS, _LISTED_PER_NAMED = 32, 200
_MAX_BROADCAST_FILES = 500_000

LOG_FILE_KEYS = ["log_id", "file_no"]

_FILE_NAME_PATTERN = (
    r"^(?:events_(\d+)_)?(.+?)(?:\.(zstd?|lz4|snappy|lzf))?(?:\.(compact|inprogress))?$"
)
_FILE_NO, _LOG_ID, _CODEC = range(1, 4)
_STATUS_FILE_PREFIX = "appstatus_"
_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

# Pickle the decoders by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(log_codecs)


@dataclass(frozen=True)
class ChangedFiles:
    """Log files that are new or have grown: ``count`` rows of ``(log_id, file_no, length)``, and all their lines."""

    files: DataFrame
    count: int
    lines: DataFrame


def find_changed_log_files(
    spark: SparkSession, folder: str, known: DataFrame, limit: int | None = None
) -> ChangedFiles | None:
    """Return the files in ``folder`` that are missing from ``known`` or differ in length, or ``None`` if there are none.

    Logs are append-only, so the length is enough to detect a change. Files beyond ``limit`` are deferred to the next call.
    An unsupported codec raises an error, since skipping its logs would make the cluster look idle.
    """
    listing = spark.read.load(folder, "binaryFile", **_READ_OPTIONS)
    file_cols = (
        "path",
        "length",
        _extract_file_name_part(_CODEC).alias("codec"),
        _modification_time_ms().alias("modified"),
    )
    log_files = listing.filter(_is_log_file()).select(
        *_log_file_key_columns(), *file_cols
    )
    # While a log is being compacted or renamed, two files may have the same number.
    files = log_files.coalesce(spark.sparkContext.defaultParallelism).groupBy(
        *LOG_FILE_KEYS
    )
    unreadable_path = F.min(
        F.when(~F.col("codec").isin("", *log_codecs.CODECS), F.col("path"))
    ).alias("unreadable")
    file_stats = F.sum("length").alias("length"), F.min("modified").alias("modified")
    files = files.agg(
        *file_stats, F.collect_list("path").alias("paths"), unreadable_path
    )
    known_flags = known.select(*LOG_FILE_KEYS, "length", F.lit(True).alias("is_known"))
    files, metrics = materialize_observed(
        files.join(known_flags, [*LOG_FILE_KEYS, "length"], "left"),
        known=F.count("is_known"),
        unreadable=F.min("unreadable"),
        since=F.min(F.when(F.col("is_known").isNull(), F.col("modified"))),
    )
    if path := metrics["unreadable"]:
        raise InvalidRequest(
            f"{path} has an unsupported codec; use one of {', '.join(log_codecs.CODECS)}"
        )

    changed, count = (
        files.filter("is_known IS NULL"),
        metrics["rows"] - metrics["known"],
    )
    if limit is not None and count > limit:
        changed, count = changed.orderBy("file_no", "log_id").limit(limit), limit
    if not count:
        return None
    if count == metrics["rows"]:
        lines = _read_lines(
            spark.read.load(folder, "text", **_READ_OPTIONS), listing, count
        )
    elif count <= min(
        MAX_NAMED_FILES, max(_NAMED_WITHOUT_TASKS, metrics["rows"] // _LISTED_PER_NAMED)
    ):
        lines = read_log_lines(
            spark,
            [row.col for row in changed.select(F.explode("paths")).collect()],
            count,
        )
    else:
        # Spark pushes this filter down to the file listing, so files older than every changed file are not opened.
        is_recent = _modification_time_ms() >= metrics["since"]
        changed_keys = changed.select(*LOG_FILE_KEYS)
        text = spark.read.load(folder, "text", **_READ_OPTIONS)
        lines = _read_lines(text.filter(is_recent), listing.filter(is_recent), count)
        lines = lines.join(
            (
                F.broadcast(changed_keys)
                if count <= _MAX_BROADCAST_FILES
                else changed_keys
            ),
            LOG_FILE_KEYS,
            "semi",
        )
    return ChangedFiles(changed.select(*LOG_FILE_KEYS, "length"), count, lines)


def read_log_lines(
    spark: SparkSession, paths: Sequence[str], file_count: int | None = None
) -> DataFrame:
    """Read files or folders as ``(log_id, file_no, line_no, line)``, spreading large files across partitions.

    ``line_no`` sorts in log order. It combines the file number, file size, split offset and position in the task, which
    avoids a shuffle or a count. When a file has grown, all its lines sort after those from an earlier read.

    Spark creates a task for every few dozen small files. Pass ``file_count`` to coalesce them into fewer partitions.
    """
    text, binary_files = (
        spark.read.load(list(paths), source, **_READ_OPTIONS)
        for source in ("text", "binaryFile")
    )
    return _read_lines(text, binary_files, file_count)


def _read_lines(
    text: DataFrame, binary_files: DataFrame, file_count: int | None
) -> DataFrame:
    """Read the lines of uncompressed files from ``text`` and those of compressed files from ``binary_files``."""
    plain = text.filter(_is_log_file() & (_extract_file_name_part(_CODEC) == ""))
    compressed = binary_files.filter(
        _is_log_file() & (_extract_file_name_part(_CODEC) != "")
    )
    size = F.col("_metadata.file_size")

    def read_matching(predicate: Column) -> DataFrame:
        decompressed = _read_compressed_lines(
            compressed.filter(predicate & (size <= UNSPLIT_BYTES)), F.col("content")
        )
        return _read_plain_lines(plain.filter(predicate)).union(decompressed)

    small_file_lines = read_matching(size <= SMALL_FILE_BYTES)
    if file_count is not None:
        parallelism = text.sparkSession.sparkContext.defaultParallelism
        small_file_lines = small_file_lines.coalesce(
            max(parallelism, file_count // SMALL_FILES_PER_TASK + 1)
        )
    streamed = _read_compressed_lines(
        compressed.filter(size > UNSPLIT_BYTES), F.lit(None).cast("binary")
    )
    return (
        streamed.repartition("log_id", "line_no")
        .union(read_matching(size > SMALL_FILE_BYTES))
        .union(small_file_lines)
    )


def _read_plain_lines(text: DataFrame) -> DataFrame:
    position_cols = "_metadata.file_size", F.col("_metadata.file_block_start").alias(
        "split_start"
    )
    return _with_line_numbers(
        text.select(
            *_log_file_key_columns(), *position_cols, F.col("value").alias("line")
        )
    )


def _read_compressed_lines(files: DataFrame, content: Column) -> DataFrame:
    """Decompress files into lines. If ``content`` is null, the file is streamed from storage and can be any size."""

    def open_stream(uri: str) -> pa.NativeFile:
        filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        return filesystem.open_input_stream(path, compression=None, buffer_size=1 << 20)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *file_metadata, codec, uri, data in zip(*batch.columns):
                with (
                    pa.BufferReader(data.as_buffer())
                    if data.is_valid
                    else open_stream(uri.as_py())
                ) as stream:
                    for lines in log_codecs.decode_lines(codec.as_py(), stream):
                        columns = [
                            *(
                                pa.repeat(value, len(lines))
                                for value in (*file_metadata, 0)
                            ),
                            pa.array(lines),
                        ]
                        yield pa.record_batch(
                            columns,
                            ["log_id", "file_no", "file_size", "split_start", "line"],
                        )

    limit_arrow_batch_size(files.sparkSession)
    source_cols = (
        _extract_file_name_part(_CODEC).alias("codec"),
        "_metadata.file_path",
        content.alias("content"),
    )
    decoder_input = files.select(
        *_log_file_key_columns(), "_metadata.file_size", *source_cols
    )
    schema = (
        "log_id string, file_no int, file_size bigint, split_start bigint, line string"
    )
    return _with_line_numbers(decoder_input.mapInArrow(decode, schema))


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    line_no = F.struct(
        "file_no",
        "file_size",
        "split_start",
        F.monotonically_increasing_id().alias("place"),
    )
    return lines.select(*LOG_FILE_KEYS, line_no.alias("line_no"), "line")


def _is_log_file() -> Column:
    return ~F.col("_metadata.file_name").startswith(_STATUS_FILE_PREFIX)


def _modification_time_ms() -> Column:
    return F.unix_millis("_metadata.file_modification_time")


def _extract_file_name_part(group: int) -> Column:
    return F.regexp_extract("_metadata.file_name", _FILE_NAME_PATTERN, group)


def _log_file_key_columns() -> tuple[Column, Column]:
    log_id = F.url_decode(
        F.replace(_extract_file_name_part(_LOG_ID), F.lit("+"), F.lit("%2B"))
    )
    return log_id.alias("log_id"), F.coalesce(
        _extract_file_name_part(_FILE_NO).try_cast("int"), F.lit(1)
    ).alias("file_no")
