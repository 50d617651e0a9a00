"""E-mail addresses, IP addresses, card numbers and phone numbers in a text, found by built-in functions.

A span is a struct of ``start`` and ``end`` (code points from 0, the end exclusive), ``kind`` and the ``value`` there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarn.llm.expressions import let, find_all_matches, prefix_scan

# Quantifiers are possessive, and no attempt starts inside a run from whose start one has failed. That changes no match,
# but keeps the search linear and off the call stack on runs of any length.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?+[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        weighted = digit.cast("int") * (place % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        values = F.transform(find_all_matches(F.reverse(digits), "."), luhn_value)
        return F.length(digits).between(14, 19) & (
            F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0
        )

    return let(_extract_digits(value), is_valid)


IDENTIFIER_KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (_EMAIL, lambda value: F.lit(True)),
    "ip": (_IP, _is_ip),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, lambda value: F.length(_extract_digits(value)).between(10, 15)),
}


def has_identifier(text: Column) -> Column:
    """Whether :func:`identifier_spans` finds anything, without working out where."""
    found = F.lit(False)
    for pattern, is_valid in IDENTIFIER_KINDS.values():
        found |= F.exists(find_all_matches(text, pattern), is_valid)
    return F.when(text.rlike("[0-9@]"), found).otherwise(False)


def identifier_spans(text: Column) -> Column:
    """The spans of all kinds, by start and then in the order of ``KINDS``. Those of different kinds may overlap.

    A match that fails its kind's check is dropped, and no shorter match is tried in its place.
    """

    def valid_spans(kind: str) -> Column:
        pattern, is_valid = IDENTIFIER_KINDS[kind]
        return F.filter(
            find_match_spans(text, pattern, kind), lambda span: is_valid(span["value"])
        )

    return sort_by_start(F.concat(*map(valid_spans, IDENTIFIER_KINDS)))


def normalize_identifier(span: Column) -> Column:
    """What an identifier stands for, whatever its case or grouping of digits."""
    plain = F.when(
        span["kind"].isin("card", "phone"), _extract_digits(span["value"])
    ).otherwise(F.lower(span["value"]))
    return F.concat_ws(":", span["kind"], plain)


def find_match_spans(text: Column, pattern: str, kind: str) -> Column:
    """The matches of ``pattern`` as spans. Their positions add up the lengths of the matches and the gaps between."""

    def span(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(
            start.alias("start"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            value.alias("value"),
        )

    def placed(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, F.size(values) + 1), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        return F.zip_with(values, ends, span)

    return let(find_all_matches(text, pattern), placed)


def sort_by_start(spans: Column) -> Column:
    """Spans sorted by their start. Those that start together keep their order."""
    return F.array_sort(spans, lambda left, right: left["start"] - right["start"])
