"""Typed errors. Rejected requests, failed jobs and lost sessions raise instead of returning an empty result."""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError, Py4JNetworkError
from pyspark.errors import PySparkException


class TarnError(RuntimeError):
    """Base class for all library errors. ``kind`` is a stable error code for callers to branch on."""

    kind: str


class WritesDisabled(TarnError):
    """A write was rejected because writes are disabled. Nothing was read, written or recorded."""

    kind = "disabled"


class SessionUnavailable(TarnError):
    """The Spark session is unreachable, so the outcome of the operation is unknown."""

    kind = "unreachable"


class JobFailed(TarnError):
    """The operation was attempted and failed."""

    kind = "job_failed"


class NotFound(JobFailed):
    """A table, version, run or monitored entity does not exist."""


class InvalidRequest(JobFailed):
    """An argument or a manifest is malformed."""


class CommitConflict(JobFailed):
    """A concurrent writer modified ``table`` between the start of a write and its commit."""

    def __init__(self, table: str) -> None:
        super().__init__(f"table {table!r} was changed by another writer")
        self.table = table


@contextmanager
def typed_errors(action: str) -> Iterator[None]:
    """Re-raise Spark exceptions from the block as typed errors, prefixing the message with ``action``."""
    try:
        yield
    except (Py4JNetworkError, ConnectionError) as error:
        raise SessionUnavailable(
            f"{action}: the Spark session is unreachable: {error}"
        ) from error
    except (PySparkException, Py4JJavaError) as error:
        raise JobFailed(f"{action}: {str(error).strip()}") from error


def require_one_of(name: str, value: str, allowed: Collection[str]) -> None:
    """Reject a value not in ``allowed``, so that a typo is not mistaken for "no matches"."""
    if value not in allowed:
        raise InvalidRequest(
            f"{name} must be one of {', '.join(allowed)}; got {value!r}"
        )


def require_non_negative(**values: int | None) -> None:
    """Reject negative limits, offsets and lengths. ``None`` is treated as unset."""
    for name, value in values.items():
        if value is not None and value < 0:
            raise InvalidRequest(f"{name} must not be negative; got {value}")
