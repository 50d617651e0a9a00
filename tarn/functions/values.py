"""Column expression helpers for strings, arrays and counters."""

from __future__ import annotations

import operator
import re
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_non_empty(*columns: Column) -> Column:
    """Return true if every string column is non-null and non-empty. The result is never null."""
    return reduce(
        operator.and_, (column.isNotNull() & (column != "") for column in columns)
    )


def first_line(text: Column) -> Column:
    """Return ``text`` up to its first newline."""
    return F.substring_index(text, "\n", 1)


def deterministic_uuid(name: Column) -> Column:
    """Return the MD5 hash of ``name`` formatted as a UUID."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )


def whole_number(text: Column) -> Column:
    """Parse an integer string as a bigint. Return null for fractions, whitespace, non-numeric text and overflow."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def list_length(array_col: Column) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(array_col), F.lit(0))


def total(value: Column | str) -> Column:
    """Sum ``value`` across rows, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def matches_name_pattern(name: Column, pattern: str) -> Column:
    """Match a full name against a pattern like ``a*|*b``, ignoring case. ``|`` is alternation; ``*`` is a wildcard."""
    like_patterns = (
        re.sub(r"([\\%_])", r"\\\1", part).replace("*", "%")
        for part in pattern.split("|")
    )
    return reduce(
        operator.or_, (name.ilike(like_pattern) for like_pattern in like_patterns)
    )


def error_signature(error_text: Column) -> Column:
    """Normalize an error's first line: replace single-quoted strings with ``?`` and words with digits with ``#``."""
    masked_line = F.regexp_replace(first_line(error_text), r"'[^']*+'", "?")
    return F.regexp_replace(
        masked_line, r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#"
    )
