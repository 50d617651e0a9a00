"""Generate corrupted copies of the platform's tables with nulls, ties, unexpected values, duplicates and malformed JSON."""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


@dataclass(frozen=True)
class TableConstraints:
    """Constraints that a table must still satisfy after corruption."""

    key: str
    never_null: str = ""
    may_repeat: bool = False


TABLE_CONSTRAINTS = {
    "event_log": TableConstraints("log_id line_no file_no", "line", may_repeat=True),
    "graph_changesets": TableConstraints("changeset_id", "connector submitted_at"),
    "lineage_events": TableConstraints(
        "event_id", "activity_id arrived_at event_time", may_repeat=True
    ),
    "run_feed": TableConstraints("message_id", "arrived_at remote_url"),
    "task_polls": TableConstraints(
        "app_id task_id polled_at",
        "executor_id host launch_time stage_attempt stage_id status task_attempt task_index",
        may_repeat=True,
    ),
    "transform_manifests": TableConstraints("manifest_id", "queued_at"),
    "transform_runs": TableConstraints(
        "run_id",
        "kind output_table remote_url status submitted_at transform_name",
        may_repeat=True,
    ),
}
JSON_COLUMNS = ("line", "payload")


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int) -> None:
    rng = random.Random(seed)
    for path in sorted(source_dir.glob("*.parquet")):
        table = pq.read_table(path)
        if path.stem in TABLE_CONSTRAINTS:
            table = pa.Table.from_pylist(
                _corrupt_rows(rng, table.to_pylist(), TABLE_CONSTRAINTS[path.stem]),
                table.schema,
            )
        pq.write_table(table, target_dir / path.name)


def _corrupt_rows(
    rng: random.Random, source_rows: list[dict], constraints: TableConstraints
) -> list[dict]:
    key_columns = constraints.key.split()
    non_null_columns = constraints.never_null.split()
    rows = list(
        {
            tuple(row[column] for column in key_columns): dict(row)
            for row in source_rows
        }.values()
    )
    for column in (column for column in source_rows[0] if column not in key_columns):
        column_values = [row[column] for row in source_rows]
        for row in rows:
            if column in JSON_COLUMNS:
                row[column] = _corrupt_json(rng, row[column])
            else:
                row[column] = _corrupt_value(
                    rng, row[column], column_values, column not in non_null_columns
                )
    if constraints.may_repeat:
        rows += rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return rows


def _corrupt_value(
    rng: random.Random,
    value: object,
    column_values: Sequence = (),
    nullable: bool = True,
) -> object:
    rand = rng.random()
    if nullable and rand < 0.03:
        return None
    if column_values and rand > 0.96:
        return rng.choice(column_values[:3] if rand > 0.98 else column_values)
    match value:
        case str() if rand > 0.94:
            return rng.choice(["", value.upper(), f" {value}", f"{value}😀"])
        case datetime() if rand > 0.8:
            return value.replace(minute=0, second=0, microsecond=0)
        case int() if rand > 0.93:
            return type(value)(0)
        case list():
            return [
                _corrupt_value(rng, item)
                for item in (value + value[:1] if rand > 0.9 else value)
            ]
        case dict():
            return {
                field: _corrupt_value(rng, field_value)
                for field, field_value in value.items()
            }
    return value


def _corrupt_json(rng: random.Random, text: str | None) -> str | None:
    try:
        document = json.loads(text)
    except (TypeError, ValueError):
        return text
    rand = rng.random()
    if rand < 0.01:
        return text[: rng.randrange(len(text))]
    if rand < 0.015:
        return text + rng.choice([" x", "}", text, ',"x":2', ',"whole":true} junk'])
    return json.dumps(
        _drop_or_nullify_fields(rng, document),
        separators=(",", ":") if rand < 0.94 else None,
        sort_keys=rand > 0.97,
    )


def _drop_or_nullify_fields(rng: random.Random, node: object) -> object:
    """Return a copy of the parsed JSON with a few random fields dropped or set to null."""
    if isinstance(node, list):
        return [_drop_or_nullify_fields(rng, item) for item in node]
    if isinstance(node, dict):
        retained_fields = [field for field in node if rng.random() > 0.015]
        return {
            field: (
                _drop_or_nullify_fields(rng, node[field])
                if rng.random() > 0.01
                else None
            )
            for field in retained_fields
        }
    return node
