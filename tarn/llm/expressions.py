"""Building blocks for operators that are written in built-in functions alone."""

from __future__ import annotations

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once. Named directly inside a lambda, it would be once per element."""
    return F.get(F.transform(F.array(value), body), 0)


def with_columns_computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once per row: the optimizer copies no generator into the steps after it."""
    fields = (column.alias(name) for name, column in columns.items())
    return rows.select("*", F.inline(F.array(F.struct(*fields))))


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """The running totals of an array of integers that are not negative, or another scan whose identity is 0.

    It takes log n passes over the array, where appending to an array for each element would copy it n times.
    """

    def widened(totals: Column, stride: Column) -> Column:
        return F.transform(
            totals,
            lambda total, at: combine(
                total, F.coalesce(F.get(totals, at - stride), F.lit(0))
            ),
        )

    def scanned(numbers: Column) -> Column:
        passes = F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda power: F.pow(2, power).cast("int")),
            numbers,
            widened,
        )

    return let(values, scanned)


def collection_literal(value: object, data_type: str) -> Column:
    """A list or dictionary as one literal. ``lit`` would build an expression for each element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def text_or_empty() -> Column:
    """The ``text`` column, with null read as the empty text."""
    return F.coalesce(F.col("text"), F.lit(""))


def find_all_matches(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern`` that do not overlap."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)
