"""Tail a folder of event logs while applications write to them."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarn.errors import JobFailed, typed_errors
from tarn.functions.times import timestamp_literal, utc_now
from tarn.session import scratch_scope
from tarn.sources.keyed_table import KeyedTable, keep_latest
from tarn.sources.log_files import LOG_FILE_KEYS, find_changed_log_files
from tarn.sources.tables import create_dataframe
from tarn.sources.warehouse import Warehouse
from tarn.streaming.sink import BatchWriter

_FILE_NOT_FOUND_ERRORS = ("PATH_NOT_FOUND", "FILE_NOT_EXIST", "FileNotFoundError")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogTail:
    """Passes the lines of every file in ``folder`` that is new or has grown to ``writer``.

    Spark's file source reads each file once, so it would miss data appended to an open file. Instead, processed file
    lengths are tracked in a progress table named after ``name`` and committed atomically with the writer's output, so
    an interruption loses no data. A file that has grown is reread from the start, which recovers any truncated line;
    with rolling logs, that is at most one file per running application.

    By default, a batch includes all changed files. Each batch lists the folder and may scan the stored state, so
    splitting a backlog by ``max_files`` loses less work on interruption, but takes time quadratic in the backlog size.
    """

    warehouse: Warehouse
    name: str
    folder: str
    writer: BatchWriter
    max_files: int | None = None

    def advance(self) -> int:
        """Commit one batch and return the number of files in it."""
        spark = self.warehouse.spark
        action = f"following the event logs in {self.folder}"
        progress = KeyedTable(
            f"system.live.read_files.{self.name}",
            tuple(LOG_FILE_KEYS),
            keep_latest("read_at"),
        )
        with typed_errors(action), scratch_scope(
            spark
        ), self.warehouse.transaction() as transaction:
            processed_files = create_dataframe(
                spark, [], "log_id string, file_no int, length bigint"
            )
            if transaction.head(progress.name):
                processed_files = progress.read(self.warehouse)
            if (
                changed := find_changed_log_files(
                    spark, self.folder, processed_files, self.max_files
                )
            ) is None:
                return 0
            self.writer(transaction, changed.lines)
            progress.upsert(
                transaction,
                changed.files.withColumn("read_at", timestamp_literal(utc_now())),
                merged=True,
            )
            return changed.count

    def catch_up(self) -> int:
        """Commit batches until one does not reach ``max_files``, and return the total number of files read."""
        total = 0
        while (file_count := self.advance()) == self.max_files:
            total += file_count
        return total + file_count

    def start(self, interval: str) -> StreamingQuery:
        """Run :meth:`catch_up` at a trigger ``interval`` such as ``"1 minute"`` until the returned query is stopped."""

        def on_trigger(_: DataFrame, __: int) -> None:
            try:
                self.catch_up()
            except JobFailed as error:
                # A log is renamed when its application ends, which can happen between listing and reading it.
                if not any(marker in str(error) for marker in _FILE_NOT_FOUND_ERRORS):
                    raise
                logger.warning("the next batch will try again: %s", error)

        rate_stream = self.warehouse.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        stream_writer = rate_stream.writeStream.foreachBatch(on_trigger).trigger(
            processingTime=interval
        )
        return stream_writer.start(
            checkpointLocation=f"{self.warehouse.root}/streams/{self.name}-ticks"
        )
