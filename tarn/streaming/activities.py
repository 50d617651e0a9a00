"""Aggregate lineage listener events into one record per activity, regardless of arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.sources.keyed_table import KeyedTable
from tarn.sources.warehouse import Transaction, Warehouse

END_EVENTS = ("COMPLETE", "FAIL", "ABORT")


def _merge_activities(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial records. Table arrays are zipped, exploded and collected as sets, so no buffer exceeds the result."""
    exploded_tables = F.posexplode_outer(
        F.arrays_zip("tables_read", "tables_written")
    ).alias("place", "names")
    return (
        parts.select(*keys, "started_at", "ending", "event_count", exploded_tables)
        .groupBy(*keys)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ending").alias("ending"),
            F.sum(F.expr("if(place > 0, 0, event_count)")).alias("event_count"),
            F.sort_array(F.collect_set("names.tables_read")).alias("tables_read"),
            F.sort_array(F.collect_set("names.tables_written")).alias("tables_written"),
        )
    )


_EVENTS = KeyedTable("system.lineage.events", ("event_id",))
_ACTIVITIES = KeyedTable(
    "system.lineage.activities", ("activity_id",), _merge_activities
)


def write_activities(transaction: Transaction, events: DataFrame) -> None:
    """Insert new events, deduplicated by ``event_id``, and merge them into their activities."""
    projected = events.select(
        "event_id",
        "activity_id",
        "event_time",
        "event_type",
        "input_tables",
        "output_tables",
    )
    event_type = F.col("event_type")
    updates = _EVENTS.insert_unseen(transaction, projected).select(
        "activity_id",
        F.when(event_type == "START", F.col("event_time")).alias("started_at"),
        F.when(
            event_type.isin(*END_EVENTS),
            F.struct("event_time", "event_id", "event_type"),
        ).alias("ending"),
        F.lit(1).alias("event_count"),
        F.coalesce("input_tables", F.array()).alias("tables_read"),
        F.coalesce("output_tables", F.array()).alias("tables_written"),
    )
    _ACTIVITIES.upsert(transaction, updates)


def activities(warehouse: Warehouse) -> DataFrame:
    """Return each activity's earliest start, latest end and tables read and written. With no end event it is ``OPEN``."""
    return _ACTIVITIES.read(warehouse).selectExpr(
        "activity_id",
        "started_at",
        "ending.event_time AS ended_at",
        "coalesce(ending.event_type, 'OPEN') AS outcome",
        "event_count",
        "tables_read",
        "tables_written",
    )
