"""Entry point for running a single SQL statement with named parameters and DataFrames bound as tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tarn.errors import JobFailed, require_one_of, typed_errors
from tarn.functions.identifiers import quoted
from tarn.operators.reads import BoundedResult

DEFAULT_ROW_LIMIT = 1000
EXPLAIN_MODES = ("simple", "extended", "codegen", "cost", "formatted")

# Match an EXPLAIN or DESCRIBE prefix before a query. DESCRIBE also accepts a bare table name.
_EXPLAIN_OR_DESCRIBE_PATTERN = re.compile(
    rf"\s*(?:EXPLAIN(?:\s+(?:{'|'.join(EXPLAIN_MODES)}))?|DESC(?:RIBE)?(?:\s+QUERY)?)\s",
    re.I,
)
_DESCRIBE_TABLE_PATTERN = re.compile(
    r"\A\s*DESC(?:RIBE)?\s+(?:TABLE\s+)?(`(?:[^`]|``)+`|\w+)[\s;]*\Z", re.I
)


def sql_to_dataframe(
    spark: SparkSession,
    statement: str,
    args: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return the full result of a SQL statement, binding ``:name`` parameter markers from ``args``.

    If ``tables`` is given, even if empty, the statement must be a query, or an EXPLAIN or DESCRIBE of one, and can
    reference the tables by name. They are scoped to this statement and shadow catalog tables with the same name, so
    concurrent callers are isolated from each other.
    """
    with typed_errors("running SQL"):
        return _submit_sql(spark, "", statement, args, tables)


def run_sql(
    spark: SparkSession,
    statement: str,
    args: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    row_limit: int = DEFAULT_ROW_LIMIT,
) -> BoundedResult:
    """Like :func:`sql_to_dataframe`, but with a row limit so that the result is safe to collect."""
    return BoundedResult(sql_to_dataframe(spark, statement, args, tables), row_limit)


def explain_sql(
    spark: SparkSession,
    statement: str,
    args: Mapping[str, Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
    mode: str = "formatted",
) -> str:
    """Validate a statement and return its query plan without executing it."""
    require_one_of("mode", mode, EXPLAIN_MODES)
    with typed_errors("explaining SQL"):
        command = "EXPLAIN " if mode == "simple" else f"EXPLAIN {mode} "
        (plan,) = _submit_sql(spark, command, statement, args, tables).first()
    # EXPLAIN returns planning errors in its output instead of raising them.
    if (
        plan.startswith("Error occurred during query planning")
        or "AnalysisException: [" in plan
    ):
        raise JobFailed(f"explaining SQL: {plan}")
    return plan


def _submit_sql(
    spark: SparkSession,
    prefix: str,
    statement: str,
    args: Mapping[str, Any] | None,
    tables: Mapping[str, DataFrame] | None,
) -> DataFrame:
    params = dict(args) if args else None
    if tables is None:
        return spark.sql(prefix + statement, params)
    statement = _DESCRIBE_TABLE_PATTERN.sub(r"DESCRIBE QUERY TABLE \1", statement)
    if prefix_match := _EXPLAIN_OR_DESCRIBE_PATTERN.match(statement):
        prefix = prefix + prefix_match[0]
        statement = statement[prefix_match.end() :]
    query = f"({statement.rstrip().rstrip(';')}\n)"
    if not tables:
        return spark.sql(prefix + query, params)
    dfs = {f"table_{i}": df for i, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{_escape_braces(quoted(name))} AS (TABLE {{{placeholder}}})"
        for name, placeholder in zip(tables, dfs)
    )
    return spark.sql(f"{prefix}WITH {ctes} {_escape_braces(query)}", params, **dfs)


def _escape_braces(text: str) -> str:
    """Escape braces so that the ``spark.sql`` formatter does not treat them as DataFrame placeholders."""
    return text.replace("{", "{{").replace("}", "}}")
