"""Reference implementation for queue and rebuild tests that runs manifests sequentially in DuckDB."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import count

import duckdb

EXTERNAL_TABLES = {
    "lake.core.sensor_readings": "sensor_readings",
    "lake.core.sensor_registry": "sensor_registry",
}
EMPTY_RESULT = (None, None, None)


class ReferenceLake:
    """DuckDB model of the platform's tables. Each table version is a list of queries whose results are unioned."""

    def __init__(self, connection: duckdb.DuckDBPyConnection) -> None:
        self._connection = connection
        self._numbers = count()
        query = (
            "SELECT snapshot_id, table_name, parent_id, operation FROM table_snapshots"
        )
        self._snapshots = {
            str(row[0]): row[1:]
            for row in self.rows(f"{query} ORDER BY committed_at, snapshot_id")
        }
        latest_snapshots = {
            table: snapshot_id for snapshot_id, (table, *_) in self._snapshots.items()
        }
        self._current = {
            table: self._version(table, snapshot_id)
            for table, snapshot_id in latest_snapshots.items()
        }
        steps = self.rows(
            "SELECT step_name, operation, min_val FROM transform_steps ORDER BY step_id"
        )
        self._steps = {name: step for name, *step in steps}

    def rows(self, sql: str) -> list[tuple]:
        return self._connection.sql(sql).fetchall()

    def run(
        self, kind: str, body: str, inputs: Sequence[tuple], output: str, mode: str
    ) -> tuple:
        """Run a transform. Return its status and, on success, rows written, their sum(val) and the new row count."""
        versions = {
            table: (
                self._version(table, version) if version else self._current.get(table)
            )
            for table, version in inputs
        }
        if not all(versions.values()) or (mode == "create" and output in self._current):
            return "failed", *EMPTY_RESULT
        sources = {
            table: f"({' UNION ALL BY NAME '.join(subqueries)})"
            for table, subqueries in versions.items()
        }
        result_table = f"written_{next(self._numbers)}"
        try:
            query = (
                self._step(body, sources)
                if kind == "pyspark"
                else self._query(body, sources)
            )
            self._connection.execute(f"CREATE TABLE {result_table} AS {query}")
        except (duckdb.Error, LookupError):
            return "failed", *EMPTY_RESULT
        self._current[output] = [
            *(self._current.get(output, []) if mode == "append" else []),
            f"FROM {result_table}",
        ]
        total_rows = sum(
            self.rows(f"SELECT count(*) FROM ({subquery})")[0][0]
            for subquery in self._current[output]
        )
        return (
            "succeeded",
            *self.rows(f"SELECT count(*), sum(val) FROM {result_table}")[0],
            total_rows,
        )

    def _version(self, table: str, snapshot_id: str) -> list[str] | None:
        live_ids = []
        while (
            snapshot_id in self._snapshots and self._snapshots[snapshot_id][0] == table
        ):
            live_ids.append(snapshot_id)
            _, parent_id, operation = self._snapshots[snapshot_id]
            snapshot_id = (
                None if operation in ("create", "overwrite") else str(parent_id)
            )
        source = EXTERNAL_TABLES.get(
            table, "(FROM output_rows UNION ALL FROM source_rows)"
        )
        return live_ids and [
            f"SELECT * EXCLUDE (snapshot_id) FROM {source} WHERE snapshot_id IN ({', '.join(live_ids)})"
        ]

    @staticmethod
    def _query(body: str, sources: dict[str, str]) -> str:
        body = re.sub(
            r"(range\(\d+\))",
            r"\1 numbers(id)",
            re.sub(r"\b(\d+)d\b", r"\1::DOUBLE", body),
        )
        return re.sub(r"\w+\.\w+\.\w+", lambda match: sources[match[0]], body)

    def _step(self, name: str, sources: dict[str, str]) -> str:
        operation, min_val = self._steps[name]
        internal_sources = [
            sql for table, sql in sources.items() if table not in EXTERNAL_TABLES
        ]
        union_sql = " UNION ALL ".join(
            f"SELECT row_id, label, val FROM {sql}" for sql in internal_sources
        )
        exists_clauses = [
            f"EXISTS (FROM {sql} other WHERE other.row_id = own.row_id)"
            for sql in internal_sources[1:]
        ]
        query = {
            "union": union_sql,
            "distinct": f"SELECT DISTINCT * FROM ({union_sql})",
            "total": f"SELECT row_id, label, sum(val) AS val FROM ({union_sql}) GROUP BY ALL",
            "matched": f"FROM {internal_sources[0]} own WHERE {' AND '.join(['true', *exists_clauses])}",
            "unmatched": f"FROM {internal_sources[0]} own WHERE {' AND NOT '.join(['true', *exists_clauses])}",
        }[operation]
        return (
            query
            if min_val is None
            else f"FROM ({query}) WHERE val > '{min_val}'::DOUBLE"
        )


def replay_queue(lake: ReferenceLake, rejected_ids: set[int]) -> Iterator[tuple]:
    """Replay the manifests in queue order and yield the outcome of each."""
    columns = (
        "manifest_id, kind, body, inputs, output_table, coalesce(output_mode, 'append')"
    )
    queue = lake.rows(
        f"SELECT {columns} FROM transform_manifests ORDER BY queued_at, manifest_id"
    )
    for manifest_id, kind, body, inputs, *output in queue:
        if manifest_id in rejected_ids:
            yield manifest_id, "rejected", *EMPTY_RESULT
        elif not output[0]:
            yield manifest_id, "failed", *EMPTY_RESULT
        else:
            yield manifest_id, *lake.run(
                kind, body, [tuple(source.values()) for source in inputs or ()], *output
            )


def replay_rebuild(lake: ReferenceLake) -> list[tuple]:
    """Rebuild tables in dependency order and return their outcomes. Tables that never become ready stay blocked."""
    inputs_expr = (
        "[i.table_name FOR i IN coalesce(inputs, []) IF i.table_name IS NOT NULL]"
    )
    runs_sql = f"SELECT output_table, kind, body, {inputs_expr} FROM transform_runs WHERE status = 'succeeded'"
    pending = {
        table: transform
        for table, *transform in lake.rows(f"{runs_sql} ORDER BY submitted_at, run_id")
    }
    outcomes = dict.fromkeys(pending, ("blocked", None, None))

    def is_ready(table: str) -> bool:
        return all(
            outcomes[dep][0] == "succeeded"
            for dep in pending[table][2]
            if dep in outcomes and dep != table
        )

    while ready := [table for table in pending if is_ready(table)]:
        for table in ready:
            kind, body, dependencies = pending.pop(table)
            outcomes[table] = lake.run(
                kind,
                body or "",
                [(dep, None) for dep in dependencies],
                table,
                "overwrite",
            )[:3]
    return [(table, *outcome) for table, outcome in outcomes.items()]
