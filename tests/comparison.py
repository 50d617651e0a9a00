"""Assertions that compare a DataFrame with DuckDB's result on the same Parquet tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tarn.plans.expected import load_expected_sql
from tests.builders import get_physical_plan

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "BIGINT[]": "array<bigint>",
    "VARCHAR[]": "array<string>",
}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order. Floats use a tolerance because summation order affects rounding."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that ``df`` has the same column names, types and rows as the result of ``sql``. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        schema = [
            (name, DUCKDB_TO_SPARK_TYPES.get(str(dtype), dtype))
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = relation.fetchall()
    assert df.dtypes == schema, f"got {df.dtypes}, expected {schema}"
    assert_same_rows(df.collect(), expected)
    return len(expected)


def assert_job_matches_its_sql(
    job: Callable, spark: SparkSession, data_dir: str | Path, **options
) -> int:
    """Run a built-in job on ``data_dir`` and assert that it matches its reference SQL and avoids unscalable operators.

    The operator check covers the physical plans of the result and of every intermediate Parquet write.
    """
    write_plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        write_plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        result = job(spark, str(data_dir), **options)
    for plan in (*write_plans, get_physical_plan(result)):
        assert not [
            operator for operator in UNSCALABLE_OPERATORS if operator in plan
        ], plan
    return assert_matches_sql(result, load_expected_sql(job), data_dir)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
