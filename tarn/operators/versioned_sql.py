"""Run SQL that references versioned warehouse tables, with support for time travel."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarn.functions.identifiers import SQL_COMMENT, SQL_STRING, may_define_cte, quoted
from tarn.operators.sql import sql_to_dataframe
from tarn.sources.warehouse import Warehouse

_IDENTIFIER_PATTERN = r"`(?:[^`]|``)*+`|\w++"
_VERSION_CLAUSE_PATTERN = rf"(?:\s|{SQL_COMMENT})++(?:FOR\s+)?(?:SYSTEM_)?VERSION\s+AS\s+OF\s+(?P<pin>-?\d+\b|'[^']+')"
_TABLE_REFERENCE_PATTERN = rf"(?P<name>(?:{_IDENTIFIER_PATTERN})(?:\.(?:{_IDENTIFIER_PATTERN}))*+)(?:{_VERSION_CLAUSE_PATTERN})?"
_TOKEN_PATTERN = re.compile(
    rf"{SQL_STRING}|{SQL_COMMENT}|[:.]\w+|{_TABLE_REFERENCE_PATTERN}",
    re.IGNORECASE | re.DOTALL,
)
_SNAPSHOTS_SUFFIX = "snapshots"


class _TableReference(NamedTuple):
    """A reference to a table version, or to the table's snapshot history if ``version`` is ``None``."""

    table: str
    version: str | None

    @property
    def alias(self) -> str:
        return (
            self.table.rpartition(".")[2].lower() if self.version else _SNAPSHOTS_SUFFIX
        )


def versioned_sql(
    warehouse: Warehouse, statement: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a statement with no row limit, binding ``:name`` parameters from ``args``. See :func:`bind_tables`."""
    statement, tables = bind_tables(warehouse, statement)
    return sql_to_dataframe(warehouse.spark, statement, args, tables)


def bind_tables(
    warehouse: Warehouse, statement: str
) -> tuple[str, dict[str, DataFrame] | None]:
    """Rewrite warehouse table references as single-part aliases, and return the statement and its DataFrames by alias.

    ``t`` resolves to the same current snapshot throughout the statement. ``t VERSION AS OF <snapshot id>`` reads an
    earlier snapshot with its original schema, and ``t.snapshots`` reads the commit history. String literals and
    comments are unchanged, and names not in the warehouse are left for the session catalog to resolve or reject. An
    unknown version raises an error. Statements can query, explain or describe warehouse tables; only transforms can
    write to them.
    """
    name_matches = [
        match for match in _TOKEN_PATTERN.finditer(statement) if match["name"]
    ]
    candidates = {
        table
        for match in name_matches
        for table, _ in _candidate_prefixes(match["name"])
    }
    warehouse.log.prefetch(candidates)
    current_versions = {
        table: str(snapshot.snapshot_id)
        for table in candidates
        if (snapshot := warehouse.log.find(table))
    }
    refs_by_offset = {
        match.start(): resolved
        for match in name_matches
        if (resolved := _resolve_table_reference(match, current_versions))
    }

    # Single-part table names are bound unchanged. Qualified names are aliased to their last part, unless that is
    # ambiguous, so column references such as readings.val still resolve.
    bindings = {
        table.lower(): _TableReference(table, version)
        for table, version in current_versions.items()
        if "." not in table
    }
    refs = list(dict.fromkeys(ref for ref, _ in refs_by_offset.values()))
    alias_counts = Counter([*bindings, *(ref.alias for ref in refs)])
    aliases = {}
    for index, ref in enumerate(refs):
        is_unambiguous = alias_counts[ref.alias] == 1 and not may_define_cte(
            statement, ref.alias
        )
        aliases[ref] = ref.alias if is_unambiguous else f"{ref.alias} {index}"
        bindings[aliases[ref]] = ref

    def rewrite_reference(match: re.Match[str]) -> str:
        ref, column_parts = refs_by_offset.get(match.start(), (None, None))
        return ".".join(map(quoted, [aliases[ref], *column_parts])) if ref else match[0]

    return (
        _TOKEN_PATTERN.sub(rewrite_reference, statement),
        {alias: _opened(warehouse, ref) for alias, ref in bindings.items()} or None,
    )


def _resolve_table_reference(
    match: re.Match[str], current_versions: Mapping[str, str]
) -> tuple[_TableReference, list[str]] | None:
    """Split a name into its longest table reference and column path, or return ``None`` if it needs no rewrite."""
    pinned_version = match["pin"] and match["pin"].strip("'")
    table, suffix = next(
        (
            candidate
            for candidate in _candidate_prefixes(match["name"])
            if candidate[0] in current_versions
        ),
        (None, None),
    )
    if table is None:
        return None
    if pinned_version:
        return None if suffix else (_TableReference(table, pinned_version), suffix)
    if suffix and suffix[0].lower() == _SNAPSHOTS_SUFFIX:
        return _TableReference(table, None), suffix[1:]
    return (
        (_TableReference(table, current_versions[table]), suffix)
        if "." in table
        else None
    )


def _opened(warehouse: Warehouse, ref: _TableReference) -> DataFrame:
    if ref.version:
        return warehouse.read(*ref)
    commits = warehouse.log.frame().filter(F.col("table_name") == ref.table)
    return commits.drop("table_name", "imported", "shared_folder")


def _candidate_prefixes(name: str) -> list[tuple[str, list[str]]]:
    """Return ``(prefix, remaining parts)`` pairs for a dotted name, longest prefix first, in original and lower case."""
    parts = [
        part[1:-1].replace("``", "`") if part[0] == "`" else part
        for part in re.findall(_IDENTIFIER_PATTERN, name)
    ]
    lengths = (
        length
        for length in range(len(parts), 0, -1)
        if "." not in "".join(parts[:length])
    )
    prefixes = ((".".join(parts[:length]), parts[length:]) for length in lengths)
    return [
        (candidate, suffix)
        for table, suffix in prefixes
        for candidate in (table, table.lower())
    ]
