"""Parse raw Spark event log lines into typed events.

JSON parsing dominates the cost, so a line is parsed at most once per read, only if it may match a requested type,
and only for the requested fields. Lines that are not one complete JSON object and events missing an ID are skipped.
Projections are keyword arguments that map event types to columns: ``log.read(JobEnd=["result"])``.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.functions.deep_json import with_deep_members_as_text
from tarn.functions.identifiers import quoted
from tarn.functions.json_text import with_parsed_json
from tarn.session import materialize_observed
from tarn.sources.event_types import EVENT_TYPES, PLAN_EVENTS, TASK_EVENTS, Field
from tarn.sources.tables import read_table

BROADCAST_LOGS = 500_000

# The JVM parser's nesting limit is 1,000. Parsing wraps a line in a few more levels, and each level takes two brackets.
_MIN_DEEP_JSON_LENGTH = 1980
_EVENT_LINE_PREFIX = '{"Event":"'
# The event type is the part of the Event field after this marker, or the whole value if the marker is absent.
_TYPE_MARKER = "SparkListener"

EventProjection = Mapping[str, Sequence[str]]


@dataclass(frozen=True)
class EventLog:
    """Lines from multiple event logs: ``log_id``, ``line``, and a ``line_no`` of any type that sorts in log order."""

    rows: DataFrame

    def read(self, **projection: Sequence[str]) -> DataFrame:
        """Return ``event_type``, IDs and projected columns for all matching events, including superseded ones."""
        id_predicates = (
            " AND ".join(
                [
                    f"event_type = '{name}'",
                    *(f"{key} IS NOT NULL" for key in EVENT_TYPES[name].ids),
                ]
            )
            for name in projection
        )
        return _flatten_event(self._parsed(projection), projection).filter(
            " OR ".join(id_predicates)
        )

    def by_id(self, **projection: Sequence[str]) -> DataFrame:
        """Return one row per ID, with each type's latest event in a struct of that name. Types must share their IDs."""
        latest_events = (
            F.max_by(
                F.struct("line_no", *columns),
                F.expr(f"if(event_type = '{name}', line_no, NULL)"),
            ).alias(name)
            for name, columns in projection.items()
        )
        return (
            self.read(**projection)
            .groupBy("log_id", *_id_columns(projection))
            .agg(*latest_events)
        )

    def last(self, **projection: Sequence[str]) -> list[DataFrame]:
        """Return one DataFrame per event type, in argument order, with the latest event for each ID.

        The DataFrames differ only downstream of a shared aggregate whose result is opaque to the optimizer. A query
        that uses several of them therefore scans and parses the log once and reuses that shuffle.
        """
        line_keys = (
            f"if(event_type = '{name}', line_no, NULL)"
            for name in projection
            if EVENT_TYPES[name].accumulates
        )
        grouped = self.read(**projection).groupBy(
            "log_id", "event_type", *_id_columns(projection), *map(F.expr, line_keys)
        )
        event_struct = F.struct(
            "log_id", "line_no", "event_type", *_projected_columns(projection)
        )
        events = grouped.agg(F.max_by(event_struct, "line_no").alias("event")).select(
            "event.*"
        )
        return [
            events.filter(F.col("event_type") == name).select(
                "log_id", "line_no", *_projected_columns({name: columns})
            )
            for name, columns in projection.items()
        ]

    def log_ids(self) -> DataFrame:
        """Return the distinct log IDs, including logs with no parseable lines."""
        return self.rows.select("log_id").distinct()

    def single(self, log_id: str) -> Self:
        """Filter to a single log. The predicate is pushed down to the scan."""
        return replace(self, rows=self.rows.filter(F.col("log_id") == log_id))

    def narrowed_by(self, findings_df: DataFrame) -> tuple[Self, DataFrame]:
        """Return a view that may be pruned to the logs in ``findings_df``, along with the materialized findings.

        Pruning saves parsing, but only applies when the IDs are few enough to broadcast: raw lines cost more to
        shuffle than to parse. Callers still join to the findings, so their result is the same either way.
        """
        findings_df, metrics = materialize_observed(findings_df)
        if metrics["rows"] > BROADCAST_LOGS:
            return self, findings_df
        return (
            replace(
                self,
                rows=self.rows.join(
                    F.broadcast(findings_df.select("log_id")), "log_id", "semi"
                ),
            ),
            findings_df,
        )

    def _parsed(self, projection: EventProjection) -> DataFrame:
        return _parse_events(
            self.rows.filter(_event_type_prefilter(projection)), projection
        )


class ParsedEventLog(EventLog):
    """An :class:`EventLog` backed by the stored output of :func:`parse_all_events`, clustered by ``is_task``."""

    def _parsed(self, projection: EventProjection) -> DataFrame:
        return self.rows.filter(
            F.col("is_task").isin(*{name in TASK_EVENTS for name in projection})
        )


def read_event_log(spark: SparkSession, folder: str) -> EventLog:
    """Read the ``event_log`` table from a Parquet directory."""
    return EventLog(read_table(spark, folder, "event_log"))


def parse_all_events(lines: DataFrame) -> DataFrame:
    """Parse all known fields from every line in one pass.

    Malformed lines get a null ``event_type`` and are the only ones that retain their raw text.
    """
    events = _parse_events(
        lines,
        {name: list(event_type.fields) for name, event_type in EVENT_TYPES.items()},
    )
    event_is_string = F.col("line").startswith(_EVENT_LINE_PREFIX) | F.expr(
        "schema_of_variant(try_variant_get(try_parse_json(line), '$.Event')) = 'STRING'"
    )
    return events.withColumn(
        "event_type", F.when(event_is_string, F.col("event_type"))
    ).withColumns(
        {
            "line": F.when(F.col("event_type").isNull(), F.col("line")),
            "is_task": F.coalesce(F.col("event_type").isin(*TASK_EVENTS), F.lit(False)),
        }
    )


def _event_type_prefilter(event_types: Collection[str]) -> Column:
    """Build a filter on the line prefix, where Spark writes the event type. Lines in any other layout always pass."""
    line = F.col("line")
    prefix = F.substring_index(line, '"', 4)
    type_name = F.substring_index(F.substring_index(prefix, '"', -1), _TYPE_MARKER, -1)
    is_candidate = (
        ~line.startswith(_EVENT_LINE_PREFIX)
        | type_name.isin(*event_types)
        | prefix.contains("\\")
    )
    # Fast path: most lines are task events, which a single prefix comparison accepts or rejects.
    for name in TASK_EVENTS:
        matches_type = line.startswith(f'{_EVENT_LINE_PREFIX}{_TYPE_MARKER}{name}"')
        is_candidate = (
            (matches_type | is_candidate)
            if name in event_types
            else (~matches_type & is_candidate)
        )
    return is_candidate


def _parse_events(lines: DataFrame, projection: EventProjection) -> DataFrame:
    """Add ``event_type`` and an ``event`` struct of the projected fields, nested as in the JSON."""
    schema = _json_schema([Field("Event"), *_projected_fields(projection).values()])
    if projection.keys() & PLAN_EVENTS:
        lines = lines.withColumn(
            "text", F.coalesce(_stringify_nested_plan(F.col("line")), "line")
        )
        parsed_df = with_parsed_json(lines, "event", F.col("text"), schema).drop("text")
    else:
        parsed_df = with_parsed_json(lines, "event", F.col("line"), schema)
    marker_pos = F.instr("event.Event", _TYPE_MARKER)
    type_start = F.when(marker_pos > 0, marker_pos + len(_TYPE_MARKER)).otherwise(1)
    return parsed_df.withColumn("event_type", F.substr("event.Event", type_start))


def _stringify_nested_plan(line: Column) -> Column:
    """Rewrite a line so that its deeply nested plan is a string, which is how plans are read anyway.

    Only the few lines with enough brackets to exceed the JVM parser's nesting limit go to Python. The rest yield null.
    """

    def stringify_batch(lines: pa.Array) -> pa.Array:
        non_null_mask = lines.is_valid()
        rewritten = pa.array(
            map(with_deep_members_as_text, lines.filter(non_null_mask).to_pylist()),
            lines.type,
        )
        return pc.replace_with_mask(lines, non_null_mask, rewritten)

    def count_brackets(bracket: str) -> Column:
        return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(bracket)))

    is_long = F.octet_length(line) >= _MIN_DEEP_JSON_LENGTH
    may_exceed_depth = F.when(
        is_long,
        2 * (count_brackets("{") + count_brackets("[")) >= _MIN_DEEP_JSON_LENGTH,
    )
    return F.arrow_udf(stringify_batch, "string")(F.when(may_exceed_depth, line))


def _flatten_event(parsed_df: DataFrame, projection: EventProjection) -> DataFrame:
    """Flatten the projected fields of ``event`` into top-level columns."""
    fields = _projected_fields(projection)

    def build_select_expr(column: str) -> str:
        field_paths = {
            name: ".".join(
                ["event", *map(quoted, fields[name, column].path.split("/"))]
            )
            for name in projection
            if (name, column) in fields
        }
        # Use CASE only where needed: the JVM does not JIT-compile generated methods that grow too large.
        if len(set(field_paths.values())) == 1 and column not in _id_columns(
            projection
        ):
            return f"{next(iter(field_paths.values()))} AS {column}"
        cases = " ".join(
            f"WHEN '{name}' THEN {path}" for name, path in field_paths.items()
        )
        return f"CASE event_type {cases} END AS {column}"

    return parsed_df.selectExpr(
        "log_id",
        "line_no",
        "event_type",
        *map(build_select_expr, _projected_columns(projection)),
    )


def _projected_fields(projection: EventProjection) -> dict[tuple[str, str], Field]:
    return {
        (name, column): EVENT_TYPES[name].fields[column]
        for name, columns in projection.items()
        for column in _projected_columns({name: columns})
    }


def _json_schema(fields: Iterable[Field]) -> str:
    """Build the minimal struct schema that contains all ``fields``."""
    leaf_types, nested_fields = {}, {}
    for field in fields:
        name, _, subpath = field.path.partition("/")
        if subpath:
            nested_fields.setdefault(name, []).append(Field(subpath, field.data_type))
        else:
            leaf_types[name] = field.data_type
    field_types = leaf_types | {
        name: _json_schema(children) for name, children in nested_fields.items()
    }
    return f"struct<{', '.join(f'{quoted(name)}: {data_type}' for name, data_type in field_types.items())}>"


def _id_columns(projection: EventProjection) -> list[str]:
    return list(
        dict.fromkeys(key for name in projection for key in EVENT_TYPES[name].ids)
    )


def _projected_columns(projection: EventProjection) -> list[str]:
    return list(
        dict.fromkeys(
            [
                *_id_columns(projection),
                *(col for cols in projection.values() for col in cols),
            ]
        )
    )
