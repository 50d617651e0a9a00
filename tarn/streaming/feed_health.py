"""Health metrics for the run feed: hourly volume, invalid message counts and delay per endpoint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.times import truncate_to_hour, seconds_between
from tarn.lineage.model import parse_endpoint
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.run_feed import parse_run_feed
from tarn.sources.warehouse import Transaction
from tarn.streaming.runs import ALLOWED_LATENESS


def _merge_hourly_stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    counters = (F.sum(name).alias(name) for name in ("messages", "invalid", "late"))
    return rows.groupBy(*keys).agg(
        *counters, F.max("max_delay_seconds").alias("max_delay_seconds")
    )


FEED_HEALTH = KeyedTable(
    "system.ledger.hourly_feed_health",
    ("window_start", "endpoint"),
    _merge_hourly_stats,
)
_COUNTED_MESSAGES = KeyedTable("system.ledger.counted_messages", ("message_id",))


def write_feed_health(transaction: Transaction, messages: DataFrame) -> None:
    """Upsert the total, invalid and late message counts and the maximum delay per arrival hour and endpoint.

    Each message is counted exactly once in :data:`FEED_HEALTH`, even with out-of-order or duplicate delivery.
    """
    delay = F.when(
        F.col("problem").isNull(),
        seconds_between(F.col("submitted_at"), F.col("arrived_at")),
    )
    message_metrics = parse_run_feed(messages).select(
        "message_id",
        truncate_to_hour(F.col("arrived_at")).alias("window_start"),
        parse_endpoint(F.col("remote_url")).alias("endpoint"),
        F.lit(1).alias("messages"),
        F.col("problem").isNotNull().cast("int").alias("invalid"),
        F.when(delay > ALLOWED_LATENESS.total_seconds(), 1).otherwise(0).alias("late"),
        delay.alias("max_delay_seconds"),
    )
    FEED_HEALTH.upsert(
        transaction, _COUNTED_MESSAGES.insert_unseen(transaction, message_metrics)
    )
