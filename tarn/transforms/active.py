"""Track the active runs in this process so that they can be cancelled from another thread."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tarn.errors import NotFound

_JOB_GROUP_KEY = "spark.jobGroup.id"
_CANCEL_INTERVAL_SECONDS = 0.1


class ActiveRuns:
    """Registry of active runs.

    Each run's ID is used as its Spark job group ID, which also links its jobs to the run in the event log.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._context = spark.sparkContext
        self._finished: dict[str, threading.Event] = {}

    @contextmanager
    def running(self, run_id: str) -> Iterator[None]:
        """Mark the run as active and set this thread's job group for the duration of the block."""
        previous_job_group = self._context.getLocalProperty(_JOB_GROUP_KEY)
        self._context.setLocalProperty(_JOB_GROUP_KEY, run_id)
        self._finished[run_id] = threading.Event()
        try:
            yield
        finally:
            self._finished.pop(run_id).set()
            self._context.setLocalProperty(_JOB_GROUP_KEY, previous_job_group)

    def ids(self) -> list[str]:
        """Return the IDs of the active runs, oldest first."""
        return list(self._finished)

    def cancel(self, run_id: str | None = None) -> list[str]:
        """Cancel the jobs of one run (all runs by default), wait for those runs to end, and return their IDs.

        A cancelled run is recorded as failed, unless its last job had already succeeded.
        """
        targets = {
            active_id: finished
            for active_id, finished in self._finished.copy().items()
            if run_id in (None, active_id)
        }
        if run_id is not None and not targets:
            raise NotFound(f"run {run_id!r} is not running")
        # Retry until the runs end: Spark only cancels jobs already submitted, and a run may be between jobs.
        while pending_ids := [
            active_id
            for active_id, finished in targets.items()
            if not finished.is_set()
        ]:
            for active_id in pending_ids:
                self._context.cancelJobGroup(active_id)
            targets[pending_ids[0]].wait(_CANCEL_INTERVAL_SECONDS)
        return list(targets)
