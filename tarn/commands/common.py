"""Argument types and output helpers shared by the CLI commands."""

from __future__ import annotations

import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tarn.operators.reads import BoundedResult
from tarn.operators.sql import DEFAULT_ROW_LIMIT

Action = Callable[[SparkSession, Namespace], None]
# Registers a subcommand by name, using its action's docstring as the help text, and returns its parser.
AddCommand = Callable[[str, Action], ArgumentParser]

WAREHOUSE_HELP = "root folder of the versioned tables"


def comma_separated(text: str) -> list[str]:
    """Parse a comma-separated argument such as ``a,b,c``."""
    return [item.strip() for item in text.split(",")]


def named_value(text: str) -> tuple[str, Any]:
    """Parse a ``name=value`` argument. The value is decoded as JSON, falling back to a plain string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected name=value; got {text!r}")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def json_object_file(path: str) -> dict[str, Any]:
    """Load a single JSON object from the local file given as an argument."""
    try:
        document = json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(f"cannot read {path}: {error}") from error
    if not isinstance(document, dict):
        raise ArgumentTypeError(f"{path} does not hold a JSON object")
    return document


def print_json(value: object) -> None:
    """Print a value as JSON, serializing timestamps, dates and decimals as strings."""
    print(json.dumps(value, default=str, indent=2, ensure_ascii=False))


def print_page(result: BoundedResult) -> None:
    """Fetch a bounded result and print it with its columns, row count and truncation flag."""
    page = result.fetch()
    print_json(
        {
            "columns": page.columns,
            "row_count": page.row_count,
            "truncated": page.truncated,
            "rows": page.rows,
        }
    )


def print_rows(df: DataFrame, limit: int = DEFAULT_ROW_LIMIT) -> None:
    """Print up to ``limit`` rows as a result page."""
    print_page(BoundedResult(df, limit))
