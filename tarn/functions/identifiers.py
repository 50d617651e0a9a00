"""Helpers for rendering identifiers, literals and data types as SQL."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Patterns for the comments and string literals to skip when scanning SQL for identifiers. Use with re.DOTALL.
SQL_COMMENT = r"--[^\n]*|/\*.*?\*/"
SQL_STRING = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\""""


def may_define_cte(statement: str, name: str) -> bool:
    """Return whether the statement might define a common table expression called ``name``."""
    return bool(
        re.search(
            rf"\b{re.escape(name)}`?\s*(\([^()]*\)\s*)?AS\s*\(",
            statement,
            re.IGNORECASE,
        )
    )


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Return ``text`` as an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def top_level(name: str) -> Column:
    """Return the top-level column ``name``, treating dots literally rather than as struct field access."""
    return F.col(quoted(name))


def type_to_ddl(data_type: DataType) -> str:
    """Render a type like ``simpleString``, quoting field names where needed so the result is parseable DDL."""
    match data_type:
        case StructType():
            names = (
                name if name.isascii() and name.isidentifier() else quoted(name)
                for name in data_type.names
            )
            return f"struct<{','.join(f'{name}:{type_to_ddl(field.dataType)}' for name, field in zip(names, data_type))}>"
        case ArrayType():
            return f"array<{type_to_ddl(data_type.elementType)}>"
        case MapType():
            return f"map<{type_to_ddl(data_type.keyType)},{type_to_ddl(data_type.valueType)}>"
    return data_type.simpleString()
