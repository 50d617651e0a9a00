"""Parse and validate run records that arrive as JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.functions.json_text import variant_as_string, with_parsed_json
from tarn.functions.times import parse_iso_time
from tarn.functions.values import is_non_empty
from tarn.sources.keyed_table import KeyedTable
from tarn.sources.schemas import RUN_STATUSES, TRANSFORM_KINDS
from tarn.sources.warehouse import Transaction

# Fields that must be strings are read as variants, since the string type would also accept a number or an array.
RUN_RECORD_SCHEMA = """struct<
    run_id: variant, transform: variant, kind: string, status: string, error: variant,
    manifest: struct<body: variant, output: struct<mode: variant>>,
    inputs: array<variant>, output_table: variant, output_snapshot_id: variant, row_count: bigint,
    submitted_at: string, completed_at: string, rerun_of: variant>"""

REJECTED_MESSAGES = KeyedTable("system.ledger.rejected_messages", ("message_id",))


def parse_run_feed(messages: DataFrame) -> DataFrame:
    """Parse batch or streaming messages into ledger rows with ``message_id``, ``arrived_at`` and ``problem``.

    ``problem`` names the first failed validation rule, or is null for a valid message. ``payload`` is kept only for
    invalid messages. Missing or malformed optional fields are null, and unknown fields are ignored.
    """
    record = F.col("record")
    submitted_at = parse_iso_time(record["submitted_at"])
    runs = with_parsed_json(
        messages, "record", F.col("payload"), RUN_RECORD_SCHEMA
    ).select(
        variant_as_string(record["run_id"]).alias("run_id"),
        variant_as_string(record["transform"]).alias("transform_name"),
        "record.kind",
        variant_as_string(F.col("record.manifest.body")).alias("body"),
        "record.status",
        variant_as_string(record["error"]).alias("error_text"),
        F.transform(record["inputs"], _parse_input).alias("inputs"),
        variant_as_string(record["output_table"]).alias("output_table"),
        variant_as_string(F.col("record.manifest.output.mode")).alias("output_mode"),
        variant_as_string(record["output_snapshot_id"]).alias("output_snapshot_id"),
        "record.row_count",
        submitted_at.alias("submitted_at"),
        parse_iso_time(record["completed_at"]).alias("completed_at"),
        variant_as_string(record["rerun_of"]).alias("rerun_of"),
        "remote_url",
        "message_id",
        "arrived_at",
        "payload",
        _validation_error(record, submitted_at).alias("problem"),
    )
    return runs.withColumn(
        "payload", F.when(F.col("problem").isNotNull(), F.col("payload"))
    )


def valid_runs(parsed: DataFrame) -> DataFrame:
    """Return the run records from valid messages."""
    return parsed.filter(F.col("problem").isNull()).drop("problem", "payload")


def quarantine_invalid(transaction: Transaction, parsed: DataFrame) -> int:
    """Upsert invalid messages into the quarantine table with their reason and payload, and return the count."""
    rejected = parsed.filter(F.col("problem").isNotNull())
    return REJECTED_MESSAGES.upsert(
        transaction,
        rejected.select("message_id", "arrived_at", "remote_url", "problem", "payload"),
    )


def _parse_input(source: Column) -> Column:
    table, version = (
        variant_as_string(F.try_variant_get(source, path, "variant"))
        for path in ("$.table", "$.as_of_version")
    )
    return F.struct(table.alias("table_name"), version.alias("as_of_version"))


def _validation_error(record: Column, submitted_at: Column) -> Column:
    def is_invalid_enum(field: str, allowed: tuple[str, ...]) -> Column:
        return record[field].isNull() | ~record[field].isin(*allowed)

    required_fields = (
        variant_as_string(record[field])
        for field in ("run_id", "transform", "output_table")
    )
    return (
        F.when(record.isNull(), "not_a_json_object")
        .when(~is_non_empty(*required_fields), "missing_field")
        .when(is_invalid_enum("kind", TRANSFORM_KINDS), "bad_kind")
        .when(is_invalid_enum("status", RUN_STATUSES), "bad_status")
        .when(submitted_at.isNull(), "bad_submitted_at")
    )
