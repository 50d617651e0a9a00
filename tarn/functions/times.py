"""Arithmetic on ``timestamp_ntz`` columns that hold UTC timestamps."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_WITH_ZONE = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC datetime to a ``timestamp_ntz`` literal. ``lit`` alone would treat it as local time."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (end - start).cast("decimal(20,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (timestamp - F.expr(_EPOCH)).cast("bigint")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset into UTC. Return null for other formats or invalid dates."""
    instant = F.when(text.rlike(_ISO_WITH_ZONE), text.try_cast("timestamp_ltz"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def bound_to_millis(bound: str) -> int:
    """Convert a date or timestamp string to epoch milliseconds. The zone defaults to UTC and the time to midnight."""
    try:
        timestamp = datetime.fromisoformat(bound.replace("GMT", "").replace("UTC", ""))
    except ValueError as error:
        raise InvalidRequest(
            f"{bound!r} is neither yyyy-MM-dd nor an ISO-8601 timestamp"
        ) from error
    since_epoch = timestamp.replace(
        tzinfo=timestamp.tzinfo or UTC
    ) - datetime.fromtimestamp(0, UTC)
    return since_epoch // timedelta(milliseconds=1)
