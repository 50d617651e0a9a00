"""Summary statistics in long format: one row per column and statistic. Nulls are ignored throughout."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tarn.errors import InvalidRequest, require_one_of, typed_errors
from tarn.functions.identifiers import quoted, sql_string_literal, top_level
from tarn.functions.sketches import estimated_distinct, exact_distinct
from tarn.operators.keyed import union_all
from tarn.operators.quantiles import NEAREST_RANK, as_fractions, quantiles_by_histogram
from tarn.session import materialize
from tarn.sources.tables import TableSource, create_dataframe

DEFAULT_STATISTICS = ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")
PERCENTILE_ACCURACY = 10_000

_SUMMARY_SCHEMA = (
    "column_name string, statistic string, num_value double, text_value string"
)
_COUNT_STATISTICS = {
    "count": "count({})".format,
    "count_distinct": exact_distinct,
    "approx_count_distinct": estimated_distinct,
    "distinct": estimated_distinct,
}
_MOMENT_STATISTICS = {"mean": "avg({})".format, "stddev": "stddev_samp({})".format}
_MIN_MAX_STATISTICS = {"min": "min({})".format, "max": "max({})".format}
_NAMED_STATISTICS = _COUNT_STATISTICS | _MOMENT_STATISTICS | _MIN_MAX_STATISTICS


def summarize_table(
    source: TableSource,
    table: str,
    columns: Sequence[str] = (),
    statistics: Sequence[str] = (),
    exact: bool = True,
) -> DataFrame:
    """Return ``(column_name, statistic, num_value, text_value)`` for the numeric and string columns of a table.

    Supported statistics are ``count``, ``count_distinct``, ``approx_count_distinct`` (alias ``distinct``), ``mean``,
    ``stddev``, ``min``, ``max`` and percentiles such as ``99.9%``. String columns support only the counts, plus ``min``
    and ``max`` in ``text_value``. Exact percentiles require a few extra scans but never sort the table; with
    ``exact=False`` they are approximated from a sketch, and each column is read only once.
    """
    statistics = list(dict.fromkeys(statistics or DEFAULT_STATISTICS))
    percentiles = {
        name: Fraction(name[:-1]) / 100
        for name in statistics
        if re.fullmatch(r"\d+(\.\d+)?%", name)
    }
    named_stats = [name for name in statistics if name not in percentiles]
    for name in named_stats:
        require_one_of("a statistic that is no percentile", name, _NAMED_STATISTICS)
    if percentiles:
        as_fractions(list(percentiles.values()))

    with typed_errors(f"summarizing table {table!r}"):
        df = source.read(table).select(*(columns or ["*"]))
        numeric_cols = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
        string_cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        if not numeric_cols and not string_cols:
            raise InvalidRequest(
                f"table {table!r} has no numeric or text column among {df.columns}"
            )
        if exact and percentiles and numeric_cols:
            numeric_summary = _summarize_with_exact_percentiles(
                df, numeric_cols, named_stats, percentiles
            )
        else:
            numeric_summary = _summarize_in_one_scan(
                df, _numeric_stat_exprs(numeric_cols, named_stats, percentiles)
            )
        # String min/max would disable code generation for the whole aggregate, so aggregate those columns separately.
        return union_all(
            [
                numeric_summary,
                _summarize_in_one_scan(df, _text_stat_exprs(string_cols, named_stats)),
            ]
        )


def _numeric_stat_exprs(
    columns: Sequence[str],
    named_stats: Sequence[str],
    percentiles: Mapping[str, Fraction],
) -> Iterator[str]:
    quantiles_sql = ", ".join(
        f"{float(quantile)}D" for quantile in percentiles.values()
    )
    for name in columns:
        approx_sql = f"percentile_approx({quoted(name)}, array({quantiles_sql}), {PERCENTILE_ACCURACY})"
        yield from (
            _stat_struct_sql(
                name, statistic, number=_NAMED_STATISTICS[statistic](quoted(name))
            )
            for statistic in named_stats
        )
        yield from (
            _stat_struct_sql(name, statistic, number=f"{approx_sql}[{i}]")
            for i, statistic in enumerate(percentiles)
        )


def _text_stat_exprs(
    columns: Sequence[str], named_stats: Sequence[str]
) -> Iterator[str]:
    for name, statistic in product(columns, named_stats):
        if statistic in _COUNT_STATISTICS:
            yield _stat_struct_sql(
                name, statistic, number=_COUNT_STATISTICS[statistic](quoted(name))
            )
        elif statistic in _MIN_MAX_STATISTICS:
            yield _stat_struct_sql(
                name, statistic, text=_MIN_MAX_STATISTICS[statistic](quoted(name))
            )


def _stat_struct_sql(
    name: str, statistic: str, number: str = "NULL", text: str = "NULL"
) -> str:
    return f"struct({sql_string_literal(name)}, {sql_string_literal(statistic)}, double({number}), string({text}))"


def _stat_array_sql(stat_exprs: Iterable[str]) -> str:
    structs_sql = ", ".join(
        f"CAST({expr} AS struct<{_SUMMARY_SCHEMA}>)" for expr in stat_exprs
    )
    return f"CAST(array({structs_sql}) AS array<struct<{_SUMMARY_SCHEMA}>>) AS cells"


def _summarize_in_one_scan(df: DataFrame, stat_exprs: Iterable[str]) -> DataFrame:
    if not (stat_exprs := list(stat_exprs)):
        return create_dataframe(df.sparkSession, [], _SUMMARY_SCHEMA)
    return df.selectExpr(_stat_array_sql(stat_exprs)).select(F.inline("cells"))


def _summarize_with_exact_percentiles(
    df: DataFrame,
    numeric_cols: Sequence[str],
    named_stats: Sequence[str],
    percentiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute named statistics and exact percentiles, seeding the histograms with the first scan's count, min and max."""
    series_stats_sql = ", ".join(
        f"struct({series}L AS series, count({name}) AS n, double(min({name})) AS low, double(max({name})) AS high)"
        for series, name in enumerate(map(quoted, numeric_cols))
    )
    base_stats = materialize(
        df.selectExpr(
            _stat_array_sql(_numeric_stat_exprs(numeric_cols, named_stats, {})),
            f"array({series_stats_sql}) AS extents",
        )
    )
    numeric_df = df.select(*(top_level(name).cast("double") for name in numeric_cols))
    quantiles = list(percentiles.values())
    quantile_values = quantiles_by_histogram(
        numeric_df,
        numeric_cols,
        quantiles,
        NEAREST_RANK,
        F.lit(0),
        base_stats.select(F.inline("extents")),
    )
    percentile_labels = [
        {
            "metric_no": metric_idx,
            "quantile_no": quantile_idx,
            "column_name": name,
            "statistic": statistic,
        }
        for (metric_idx, name), (quantile_idx, statistic) in product(
            enumerate(numeric_cols), enumerate(percentiles)
        )
    ]
    percentile_stats = (
        create_dataframe(
            df.sparkSession,
            percentile_labels,
            "metric_no int, quantile_no int, column_name string, statistic string",
        )
        .join(quantile_values, ["metric_no", "quantile_no"], "left")
        .selectExpr("column_name", "statistic", "value AS num_value")
    )
    return union_all([base_stats.select(F.inline("cells")), percentile_stats])
