"""Strict parsing of JSON string columns."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
# Randomized so that input data cannot spoof the envelope it is wrapped in.
_SENTINEL = f"seal_{secrets.token_hex(8)}"


def with_parsed_json(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` as ``schema`` into ``output_col``, which is null unless ``text`` is exactly one valid JSON value.

    ``schema`` is a struct or ``array<string>``. A field with a type mismatch becomes null without affecting the other
    fields, except that ``string`` accepts any value as its JSON text. For fields that must be JSON strings, declare a
    ``variant`` and use :func:`variant_as_string`.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel, which is the second element only if there is no trailing content. ``from_json`` also flags
    both type mismatches and syntax errors as corrupt records and continues parsing; only those few flagged records are
    parsed again to distinguish the two cases.
    """
    is_struct = schema.startswith("struct<")
    sentinel_json = (
        f'{{"{_SENTINEL}":"{_SENTINEL}"}}' if is_struct else f'["{_SENTINEL}"]'
    )
    element_schema = (
        f"{schema.removesuffix('>')}, {_SENTINEL}: string>" if is_struct else schema
    )
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f",{sentinel_json}]}}")
    )
    parsed = F.from_json(
        envelope, f"{_SENTINEL} array<{element_schema}>, flawed string", _JSON_OPTIONS
    )

    def unwrap_if_valid(record: Column) -> Column:
        second_element = F.get(record[_SENTINEL], 1)
        has_sentinel = (
            second_element[_SENTINEL] if is_struct else F.get(second_element, 0)
        ) == _SENTINEL
        return F.when(
            has_sentinel
            & (record["flawed"].isNull() | F.try_parse_json(text).isNotNull()),
            record[_SENTINEL][0],
        )

    # Using a generator (explode) keeps the optimizer from repeating the parse in every later filter and projection.
    return df.withColumn(
        output_col, F.explode(F.transform(F.array(parsed), unwrap_if_valid))
    )


def variant_as_string(variant: Column) -> Column:
    """Cast a variant to string if it holds a JSON string; otherwise return null."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.cast("string"))
