"""Row-limited reads and exact row counts for a single table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.errors import NotFound, require_non_negative, typed_errors
from tarn.functions.times import epoch_seconds, timestamp_literal
from tarn.sources.tables import TableSource

DEFAULT_LIMIT = 100


@dataclass(frozen=True)
class Page:
    """Collected query results. ``truncated`` is true whenever the limit is reached, even if no more rows exist."""

    columns: list[str]
    rows: list[dict[str, Any]]
    truncated: bool

    @property
    def row_count(self) -> int:
        """The number of rows fetched."""
        return len(self.rows)


@dataclass(frozen=True)
class BoundedResult:
    """A lazily evaluated query restricted to its first ``limit`` rows."""

    query: DataFrame
    limit: int

    def __post_init__(self) -> None:
        require_non_negative(limit=self.limit)

    def rows(self) -> DataFrame:
        """Apply the limit. For a sorted query, Spark keeps the top N rows per task instead of doing a full sort."""
        return self.query.limit(self.limit)

    def numbered(self) -> DataFrame:
        """Add a 1-based row number, ``place``. The window is unpartitioned but processes at most ``limit`` rows.

        The query's columns are always preserved; on a name collision, the added column gets a ``_`` suffix.
        """
        row_number_col = self._free_name("place")
        indexed = self.rows().select(
            F.monotonically_increasing_id().alias(row_number_col), "*"
        )
        return indexed.withColumn(
            row_number_col, F.row_number().over(Window.orderBy(row_number_col))
        )

    def annotated(self) -> DataFrame:
        """Return the numbered rows with a ``truncated`` flag that has the same value in every row."""
        return self.numbered().withColumn(
            self._free_name("truncated"), F.expr("count(*) OVER ()") >= self.limit
        )

    def fetch(self) -> Page:
        """Run the query and collect the rows into a :class:`Page`."""
        with typed_errors("running the query"):
            rows = [row.asDict(recursive=True) for row in self.rows().collect()]
        return Page(self.query.columns, rows, len(rows) >= self.limit)

    def _free_name(self, name: str) -> str:
        return (
            self._free_name(f"{name}_")
            if name in map(str.lower, self.query.columns)
            else name
        )


def sort_key(spec: str) -> Column:
    """Parse a sort spec: ``name`` is ascending with nulls first, ``-name`` is descending with nulls last."""
    return F.desc(spec[1:]) if spec.startswith("-") else F.asc(spec)


def query_table(
    source: TableSource,
    table: str,
    columns: Sequence[str] = (),
    where: str | None = None,
    order_by: Sequence[str] = (),
    limit: int = DEFAULT_LIMIT,
) -> BoundedResult:
    """Query a table with a row limit. Empty ``columns`` selects all; the filter and sort may use unselected columns."""
    df = source.read(table)
    with typed_errors(f"querying table {table!r}"):
        df = df.filter(where or "true")
        if order_by:
            df = df.orderBy(*map(sort_key, order_by))
        return BoundedResult(df.select(*(columns or ["*"])), limit)


def count_rows(source: TableSource, table: str, where: str | None = None) -> int:
    """Return the exact number of rows matching the SQL filter. The filter is pushed down to the scan."""
    with typed_errors(f"counting table {table!r}"):
        return source.read(table).filter(where or "true").count()


def count_by_filter(
    source: TableSource, table: str, filters: Mapping[str, str | None]
) -> DataFrame:
    """Return ``(filter_name, row_count)`` for each named filter, using a single scan."""
    counts = (
        F.struct(
            F.lit(name).alias("filter_name"),
            F.count_if(F.expr(where or "true")).alias("row_count"),
        )
        for name, where in filters.items()
    )
    with typed_errors(f"counting table {table!r}"):
        return (
            source.read(table)
            .agg(F.array(*counts).alias("counts"))
            .select(F.inline("counts"))
        )


def filter_latest_minutes(df: DataFrame, time_col: str, num_minutes: int) -> DataFrame:
    """Filter to the latest ``num_minutes`` non-empty minutes, or return all rows if there are fewer such minutes.

    The result always includes the latest ``num_minutes`` distinct rows, regardless of duplicates. Computing the cutoff
    reads one column, and the cutoff is pushed down to the next scan, so only a small subset needs deduplicating.
    """
    require_non_negative(limit=num_minutes)
    minute = F.floor(epoch_seconds(F.col(time_col)) / 60).alias("minute")
    latest_minutes = (
        df.select(minute).distinct().orderBy(F.desc("minute")).limit(num_minutes)
    )
    minute_count, earliest = latest_minutes.agg(
        F.count("minute"), F.min("minute")
    ).first()
    if not minute_count or minute_count < num_minutes:
        return df
    return df.filter(
        F.col(time_col)
        > timestamp_literal(datetime(1970, 1, 1) + timedelta(minutes=earliest - 1))
    )


def require_rows(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise :class:`NotFound` if it is empty."""
    with typed_errors(f"looking up {description}"):
        if df.isEmpty():
            raise NotFound(f"unknown {description}")
    return df
