"""Batch writers for the stream of raw run records."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.times import truncate_to_hour
from tarn.lineage.graph import stage_runs
from tarn.session import cached, run_concurrently
from tarn.sources.keyed_table import KeyedTable, add_up
from tarn.sources.run_feed import parse_run_feed, quarantine_invalid, valid_runs
from tarn.sources.warehouse import Transaction

ALLOWED_LATENESS = timedelta(hours=24)

OUTCOME_COUNTS = KeyedTable(
    "system.ledger.hourly_outcomes",
    ("window_start", "transform_name", "status"),
    add_up,
)
_COUNTED_RUNS = KeyedTable(
    "system.ledger.hourly_outcome_runs", (*OUTCOME_COUNTS.keys, "run_id")
)


def write_lineage(transaction: Transaction, messages: DataFrame) -> None:
    """Add all valid messages, including corrections, to the lineage graph and quarantine the invalid ones."""
    with cached(parse_run_feed(messages).drop("body")) as parsed:
        stage_lineage = partial(stage_runs, transaction, valid_runs(parsed))
        run_concurrently(
            messages.sparkSession,
            [stage_lineage, partial(quarantine_invalid, transaction, parsed)],
        )


def write_outcome_counts(
    transaction: Transaction,
    messages: DataFrame,
    lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Update :data:`OUTCOME_COUNTS` with distinct run counts by submission hour, transform and status.

    A message is dropped if it arrived more than ``lateness`` after its run was submitted. Unlike a watermark, this
    check depends only on the message itself, so the result is independent of micro-batch boundaries.
    """
    on_time = valid_runs(parse_run_feed(messages)).filter(
        F.col("arrived_at") - F.col("submitted_at") <= F.lit(lateness)
    )
    run_keys = on_time.withColumn(
        "window_start", truncate_to_hour(F.col("submitted_at"))
    ).select(*_COUNTED_RUNS.keys)
    new_runs = _COUNTED_RUNS.insert_unseen(transaction, run_keys)
    OUTCOME_COUNTS.upsert(
        transaction, new_runs.selectExpr(*OUTCOME_COUNTS.keys, "1L AS runs")
    )
