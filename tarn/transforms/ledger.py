"""The persistent ledger of transform runs, and query helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.errors import NotFound
from tarn.functions.values import is_non_empty
from tarn.operators.reads import BoundedResult, filter_latest_minutes
from tarn.session import cached, run_concurrently
from tarn.sources.keyed_table import KeyedTable, keep_latest
from tarn.sources.run_feed import parse_run_feed, quarantine_invalid, valid_runs
from tarn.sources.schemas import TRANSFORM_RUNS_SCHEMA
from tarn.sources.tables import create_dataframe
from tarn.sources.warehouse import Transaction, Warehouse
from tarn.transforms.manifest import Manifest

DEFAULT_RUN_LIMIT = 100

# Upserts keep the record with the highest message_id. Only feed records have one; nulls have the lowest precedence.
LEDGER = KeyedTable("system.ledger.runs", ("run_id",), keep_latest("message_id"))
_TOTALS_TYPE = "map<string, double>"


@dataclass(frozen=True)
class RunRecord:
    """A completed execution of a manifest. A failed run has ``error_text`` but no snapshot or row count.

    ``totals`` are control totals: the sum of each numeric column of the rows written. Imported runs have none.
    """

    run_id: str
    manifest: Manifest
    status: str
    submitted_at: datetime
    completed_at: datetime | None
    remote_url: str
    rerun_of: str | None = None
    output_snapshot_id: str | None = None
    row_count: int | None = None
    error_text: str | None = None
    totals: Mapping[str, float | None] | None = None

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> RunRecord:
        """Build a record from a ledger row."""
        run_fields = {
            field.name: row.get(field.name)
            for field in fields(cls)
            if field.name != "manifest"
        }
        return cls(manifest=Manifest.from_row(row), **run_fields)

    def failed_with(self, error_text: str) -> RunRecord:
        """Return a copy marked as failed, for use when the run's output could not be committed."""
        cleared_fields = dict.fromkeys(("output_snapshot_id", "row_count", "totals"))
        return replace(self, status="failed", error_text=error_text, **cleared_fields)

    def output(self) -> tuple[str, str]:
        """Return the output table name and the ID of the snapshot that this run committed."""
        if not self.output_snapshot_id:
            raise NotFound(f"run {self.run_id!r} committed no snapshot")
        return self.manifest.output_table, self.output_snapshot_id

    def as_row(self) -> dict[str, Any]:
        """Convert this record to a ledger row."""
        return {
            name: value for name, value in vars(self).items() if name != "manifest"
        } | self.manifest.as_row()


def read_runs(warehouse: Warehouse) -> DataFrame:
    """Return the ledger with one row per run, or an empty DataFrame if it does not exist yet."""
    if warehouse.log.find(LEDGER.name) is None:
        return _ensure_totals_column(
            create_dataframe(warehouse.spark, [], TRANSFORM_RUNS_SCHEMA)
        )
    return _ensure_totals_column(LEDGER.read(warehouse).drop("message_id"))


def record_runs(transaction: Transaction, runs: Sequence[RunRecord]) -> None:
    """Upsert completed runs into the ledger."""
    schema = f"{TRANSFORM_RUNS_SCHEMA}, message_id bigint, totals {_TOTALS_TYPE}"
    runs_df = create_dataframe(
        transaction.warehouse.spark, [run.as_row() for run in runs], schema
    )
    LEDGER.upsert(transaction, runs_df.coalesce(1), merged=True)


def import_runs(warehouse: Warehouse, runs: DataFrame) -> int:
    """Deduplicate and insert the runs that are not yet in the ledger. Return the number inserted."""
    with warehouse.transaction() as transaction:
        if transaction.head(LEDGER.name):
            runs = runs.join(transaction.read(LEDGER.name), "run_id", "anti")
        return LEDGER.upsert(
            transaction,
            _ensure_totals_column(
                runs.withColumn("message_id", F.lit(None).cast("bigint"))
            ),
        )


def ingest_feed(warehouse: Warehouse, messages: DataFrame) -> dict[str, int]:
    """Upsert the valid messages into the ledger and quarantine the rest, in one commit.

    Ingestion is idempotent and independent of message order. Return the ``runs`` and ``rejected`` counts.
    """
    with cached(
        parse_run_feed(messages)
    ) as parsed, warehouse.transaction() as transaction:
        writes = [
            partial(
                LEDGER.upsert,
                transaction,
                _ensure_totals_column(valid_runs(parsed).drop("arrived_at")),
            ),
            partial(quarantine_invalid, transaction, parsed),
        ]
        return dict(
            zip(["runs", "rejected"], run_concurrently(warehouse.spark, writes))
        )


def find_run(runs: DataFrame, run_id: str) -> RunRecord:
    """Look up a run by ID in the full ledger, raising ``NotFound`` if it is missing."""
    row = runs.filter(F.col("run_id") == run_id).first()
    if row is None:
        raise NotFound(f"unknown run {run_id!r}")
    return RunRecord.from_row(row.asDict(recursive=True))


def list_runs(
    runs: DataFrame, limit: int = DEFAULT_RUN_LIMIT, transform: str | None = None
) -> DataFrame:
    """Return the latest completed runs, optionally filtered by transform. ``total`` is the count before the limit."""
    if transform is not None:
        runs = runs.filter(F.col("transform_name") == transform)
    columns = (
        "transform_name",
        "kind",
        "status",
        "output_table",
        "output_snapshot_id",
        "row_count",
    )
    candidates = filter_latest_minutes(runs, "completed_at", limit)
    sorted_runs = deduplicate_runs(
        candidates, *columns, "completed_at", "rerun_of"
    ).orderBy(F.desc("completed_at"), "run_id")
    return (
        BoundedResult(sorted_runs, limit)
        .numbered()
        .withColumn("total", runs.agg(F.count_distinct("run_id")).scalar())
    )


def deduplicate_runs(runs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per run with ``run_id`` and the given columns.

    Assumes that rows sharing a run ID are exact duplicates, as they are in a ledger export.
    """
    return runs.select("run_id", *columns).distinct()


def explode_run_inputs(runs: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode ``inputs`` into rows of the given columns, ``table_name`` and ``as_of_version``, keeping duplicates."""
    return runs.select(*columns, F.inline("inputs"))


def has_unpinned_input() -> Column:
    """Return a boolean column that is true if any of the run's inputs has no pinned version."""
    return F.coalesce(
        F.exists("inputs", lambda source: ~is_non_empty(source["as_of_version"])),
        F.lit(False),
    )


def _ensure_totals_column(runs: DataFrame) -> DataFrame:
    return (
        runs
        if "totals" in runs.columns
        else runs.withColumn("totals", F.lit(None).cast(_TOTALS_TYPE))
    )
