"""Parse arbitrarily nested JSON. Query plans can exceed the JVM parser's 1,000 levels and Python's recursion limit."""

from __future__ import annotations

import json
import re
import sys

from pyspark import cloudpickle

_MAX_DEPTH_PER_PARSE = 100
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]', re.DOTALL)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def loads(text: str) -> object:
    """Parse with ``json.loads``, falling back to layered parsing if the recursion limit is exceeded."""
    try:
        return json.loads(text)
    except RecursionError:
        return _loads_in_layers(text)


def with_deep_members_as_text(text: str) -> str | None:
    """Re-encode each deeply nested field of a JSON object as a JSON string. Return ``None`` for invalid JSON."""
    try:
        _loads_in_layers(text)
    except ValueError:
        return None
    chunks = []
    offset = 0
    field_start = 0
    max_depth = 0
    for position, is_opening, depth in _scan_brackets(text):
        max_depth = max(max_depth, depth)
        if depth == 2 and is_opening:
            field_start, max_depth = position, depth
        elif depth == 2 and max_depth > _MAX_DEPTH_PER_PARSE:
            chunks += [
                text[offset:field_start],
                json.dumps(text[field_start : position + 1]),
            ]
            offset = position + 1
    return "".join([*chunks, text[offset:]])


def _loads_in_layers(text: str) -> object:
    """Parse nested values separately every ``_MAX_DEPTH_PER_PARSE`` levels, leaving NaN placeholders in the parent."""
    stack, offset = [([], [])], 0
    for position, is_opening, depth in _scan_brackets(text):
        if depth > 0 and depth % _MAX_DEPTH_PER_PARSE == 0:
            end = position if is_opening else position + 1
            stack[-1][0].append(text[offset:end])
            offset = end
            if is_opening:
                stack.append(([], []))
            else:
                value = _loads_with_placeholders(*stack.pop())
                stack[-1][1].append(value)
    if len(stack) > 1:
        raise ValueError("the JSON text is cut off")
    return _loads_with_placeholders([*stack[0][0], text[offset:]], stack[0][1])


def _loads_with_placeholders(chunks: list[str], nested_values: list) -> object:
    def resolve_placeholder(constant: str) -> object:
        if not nested_values:
            raise ValueError(f"{constant} is not JSON")
        return nested_values.pop()

    nested_values.reverse()
    return json.loads("NaN".join(chunks), parse_constant=resolve_placeholder)


def _scan_brackets(text: str) -> list[tuple[int, bool, int]]:
    """Return ``(position, is_opening, depth)`` for each bracket outside string literals. Depth starts at 1."""
    brackets, depth = [], 0
    for match in _STRING_OR_BRACKET.finditer(text):
        if text[match.start()] != '"':
            is_opening = match[0] in "[{"
            brackets.append((match.start(), is_opening, depth + is_opening))
            depth += 1 if is_opening else -1
    return brackets
