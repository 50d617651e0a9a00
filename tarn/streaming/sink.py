"""Transactional ``foreachBatch`` sink shared by all streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tarn.session import scratch_scope
from tarn.sources.warehouse import Transaction, Warehouse

# Writes one micro-batch into an open transaction. Must be idempotent, because the same rows may be redelivered.
BatchWriter = Callable[[Transaction, DataFrame], None]


def start_stream(
    stream: DataFrame,
    writer: BatchWriter,
    warehouse: Warehouse,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that commits each micro-batch of ``stream`` through ``writer``, resuming from ``checkpoint``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query keeps running. Otherwise it processes all available
    data and stops.
    """

    def commit_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(warehouse.spark), warehouse.transaction() as transaction:
            writer(transaction, batch_df)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    sink = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return sink.trigger(**trigger).start(checkpointLocation=checkpoint)
