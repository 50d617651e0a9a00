"""Column profiles computed from the data, in one scan per table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    MapType,
    NumericType,
    StructField,
    StructType,
    VariantType,
)

from tarn.errors import InvalidRequest
from tarn.functions.identifiers import quoted, sql_string_literal
from tarn.functions.sketches import estimated_distinct, exact_distinct
from tarn.operators.keyed import union_all
from tarn.operators.reads import DEFAULT_LIMIT, BoundedResult
from tarn.session import run_concurrently
from tarn.sources.tables import TableSource, create_dataframe

_NUMERIC_AGGREGATES = {
    "mean_value": "avg",
    "stddev_value": "stddev_samp",
    "min_value": "min",
    "max_value": "max",
}
_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


@dataclass(frozen=True)
class TableInspection:
    """A table's profile, with one row per column, and a lazily fetched sample."""

    columns: DataFrame
    sample: BoundedResult


def profile_columns(
    df: DataFrame,
    count_distinct: Callable[[str], str] = estimated_distinct,
    measures: Sequence[str] = tuple(_NUMERIC_AGGREGATES),
) -> DataFrame:
    """Return one row per top-level column: its schema, ``row_count``, ``filled``, ``distinct_count`` and ``measures``.

    ``filled`` is the non-null count. Measures are null for non-numeric columns, and the distinct count is null for
    nested columns.
    """

    def build_profile_expr(ordinal: int, field: StructField) -> str:
        column = quoted(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        struct_fields = {
            "column_name": sql_string_literal(field.name),
            "ordinal": ordinal,
            "data_type": sql_string_literal(field.dataType.simpleString()),
            "is_nullable": field.nullable,
            "row_count": "count(*)",
            "filled": f"count({column})",
            "distinct_count": (
                "bigint(NULL)"
                if isinstance(field.dataType, _NESTED_TYPES)
                else count_distinct(column)
            ),
        }
        for name in measures:
            struct_fields[name] = (
                f"double({_NUMERIC_AGGREGATES[name]}({column}))"
                if is_numeric
                else "double(NULL)"
            )
        return f"struct({', '.join(f'{value} AS {name}' for name, value in struct_fields.items())})"

    profile_exprs = ", ".join(
        starmap(build_profile_expr, enumerate(df.schema, start=1))
    )
    return df.selectExpr(f"array({profile_exprs}) AS profiles").select(
        F.inline("profiles")
    )


def describe_table(source: TableSource, table: str) -> DataFrame:
    """Return a table's columns with their types and nullability, without reading any rows."""
    columns = [
        {
            "ordinal": ordinal,
            "column_name": field.name,
            "data_type": field.dataType.simpleString(),
            "is_nullable": field.nullable,
        }
        for ordinal, field in enumerate(source.read(table).schema, start=1)
    ]
    return create_dataframe(
        source.spark,
        columns,
        "ordinal int, column_name string, data_type string, is_nullable boolean",
    )


def inspect_table(
    source: TableSource, table: str, sample_limit: int = DEFAULT_LIMIT
) -> TableInspection:
    """Return a profile of a table's current state, with exact distinct counts, and a bounded sample."""
    df = source.read(table)
    return TableInspection(
        profile_columns(df, exact_distinct), BoundedResult(df, sample_limit)
    )


def profile_tables(source: TableSource, tables: Sequence[str]) -> DataFrame:
    """Profile multiple tables in one job: null count, numeric range and approximate distinct count per column."""
    if not tables:
        raise InvalidRequest("there are no tables to profile")

    def profile_table(table: str) -> DataFrame:
        profile_df = profile_columns(
            source.read(table), measures=("min_value", "max_value")
        )
        return profile_df.withColumn("table_name", F.lit(table))

    return union_all(
        run_concurrently(
            source.spark, (partial(profile_table, table) for table in tables)
        )
    ).selectExpr(
        "table_name",
        "column_name",
        "ordinal",
        "data_type",
        "is_nullable",
        "row_count",
        "row_count - filled AS null_count",
        "min_value",
        "max_value",
        "distinct_count AS distinct_estimate",
    )
