"""Built-in expressions on lists of ``(start, end)`` spans, which count from 0 and exclude their end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.expressions import let
from tarn.llm.frames import ROW_KEY, SPANS_TYPE, join_on_row_key


def merge_spans(spans: Column) -> Column:
    """The spans in ascending order, with those that overlap or touch joined."""

    def joined(starts: Column, ends: Column) -> Column:
        opening = F.filter(
            starts,
            lambda start, at: F.coalesce(start > F.get(ends, at - 1), F.lit(True)),
        )
        closing = F.filter(
            ends, lambda end, at: F.coalesce(F.get(starts, at + 1) > end, F.lit(True))
        )
        return F.zip_with(
            opening,
            closing,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    all_starts = F.sort_array(spans["start"])
    all_ends = F.sort_array(spans["end"])
    return let(
        all_starts, lambda starts: let(all_ends, lambda ends: joined(starts, ends))
    )


def total_length(spans: Column) -> Column:
    """The sum of the lengths of the spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """The UTF-8 bytes of ``text`` that ascending, separate spans do not cover. A null text has none."""

    def remaining(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(data)))
        pieces = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", pieces).cast("binary")

    return let(text.cast("binary"), remaining)


def with_removed_spans(keyed: DataFrame, removed: DataFrame) -> DataFrame:
    """Join ``removed_spans`` to documents by their row key, which is then dropped. Where there are none it is empty."""
    spans = F.coalesce("removed_spans", F.array().cast(SPANS_TYPE))
    return (
        join_on_row_key(keyed, removed, "left")
        .withColumn("removed_spans", spans)
        .drop(*ROW_KEY)
    )
