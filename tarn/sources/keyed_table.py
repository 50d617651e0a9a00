"""Merge-on-read tables with one row per key, where upsert cost is proportional to the incoming batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.errors import CommitConflict
from tarn.functions.identifiers import quoted, sql_string_literal
from tarn.operators.keyed import latest_per_key
from tarn.session import cached
from tarn.sources.snapshot_log import Snapshot, Version
from tarn.sources.warehouse import Transaction, Warehouse

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

# Maximum number of keys, as 8-byte hashes, to broadcast when looking up a batch.
BROADCAST_KEYS = 2_000_000

# Maximum first-key values to list in a pushdown filter, and how many of them also get a range on the second key.
NAMED_VALUES, RANGED_VALUES = 10_000, 32

_MAX_APPENDS = 1000
# A table smaller than this multiple of the batch row count is cheap enough to shuffle along with the batch.
_SMALL_TABLE_BATCHES = 4


def keep_one(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key. Use as the merge function when rows with the same key are identical."""
    return rows.dropDuplicates(list(keys))


def keep_latest(*order_by: str) -> MergeFunction:
    """Return a merge function that keeps the row with the highest ``order_by`` values for each key."""
    return lambda rows, keys: latest_per_key(rows, keys, order_by)


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the non-key columns by key. Use as the merge function for counters, where each row is an increment."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def build_key_pushdown_filter(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[Column, int]:
    """Return a pushdown filter that covers every key in ``rows``, along with the batch row count.

    Numeric and time keys increase as a table grows, so a range on the first key prunes the scan to recent files.
    String keys do not, and one long-lived value would widen the range to the whole history. They are listed explicitly
    when their cardinality is low enough, and the most frequent values also get a range predicate on the second key.
    """
    dtypes, range_keys = dict(rows.dtypes), keys[:2]
    agg_exprs = [
        F.count("*"),
        *(
            agg_fn(key).cast("string")
            for key in range_keys
            for agg_fn in (F.min, F.max)
        ),
    ]

    def build_range(key: str, *bounds: str | None) -> str:
        low, high = (
            f"CAST({'NULL' if bound is None else sql_string_literal(bound)} AS {dtypes[key]})"
            for bound in bounds
        )
        return f"{quoted(key)} >= {low} AND {quoted(key)} <= {high}"

    if dtypes[keys[0]] == "string":
        key_stats = (
            rows.dropna(subset=keys[0])
            .groupBy(keys[0])
            .agg(*agg_exprs)
            .take(NAMED_VALUES + 1)
        )
        if len(key_stats) <= NAMED_VALUES:
            key_stats.sort(key=lambda row: -row[1])
            predicates = [
                " AND ".join(map(build_range, range_keys, row[2::2], row[3::2]))
                for row in key_stats[:RANGED_VALUES]
            ]
            if in_literals := [
                sql_string_literal(row[0]) for row in key_stats[RANGED_VALUES:]
            ]:
                predicates.append(f"{quoted(keys[0])} IN ({', '.join(in_literals)})")
            return F.expr(" OR ".join(predicates) or "false"), sum(
                row[1] for row in key_stats
            )
    row_count, low, high = rows.agg(*agg_exprs[:3]).first()
    return F.expr(build_range(keys[0], low, high)), row_count


@dataclass(frozen=True)
class KeyedTable:
    """A versioned merge-on-read table.

    An upsert appends its rows, and ``merge`` reduces them to one per key regardless of order. The table is compacted
    once there are ``compact_after`` appends that together have at least as many rows as the base snapshot, which
    bounds write amplification.
    """

    name: str
    keys: tuple[str, ...]
    merge: MergeFunction = keep_one
    compact_after: int = 24

    def upsert(
        self, transaction: Transaction, rows: DataFrame, merged: bool = False
    ) -> int:
        """Upsert ``rows`` and return their distinct key count. Set ``merged`` if they are already unique by key."""
        return self._append(
            transaction, rows if merged else self.merge(rows, self.keys)
        ).row_count

    def upsert_returning(self, transaction: Transaction, rows: DataFrame) -> DataFrame:
        """Upsert ``rows``, which must be unique by key, and read them back so that reuse avoids recomputation."""
        return transaction.warehouse.rows(Version((self._append(transaction, rows),)))

    def insert_unseen(self, transaction: Transaction, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows`` by key, then insert and return those whose key is not yet in the table."""
        with cached(rows):
            new_df = keep_one(rows, self.keys).join(
                self.nearby(transaction, rows), list(self.keys), "anti"
            )
            return self.upsert_returning(transaction, new_df)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the committed table, merged to one row per key."""
        version = warehouse.log.version_at(warehouse.snapshot(self.name))
        return self._merged(warehouse.rows(version), version)

    def nearby(self, transaction: Transaction, rows: DataFrame) -> DataFrame:
        """Return the unmerged stored rows that may share a key with ``rows``. Callers must still join on the keys.

        The scan is pruned by :func:`build_key_pushdown_filter`. A batch of at most :data:`BROADCAST_KEYS` rows also
        filters a much larger table by broadcast semi join, so a stream does not shuffle its full history per batch.
        """
        version = transaction.head(self.name)
        if version is None:
            return rows.limit(0)
        key_filter, batch_size = build_key_pushdown_filter(rows, self.keys)
        stored_df = transaction.warehouse.rows(version).filter(key_filter)
        if (
            batch_size > BROADCAST_KEYS
            or sum(s.row_count for s in version.live)
            < _SMALL_TABLE_BATCHES * batch_size
        ):
            return stored_df
        key_hash = F.xxhash64(
            *(F.col(key).cast(stored_df.schema[key].dataType) for key in self.keys)
        )
        return stored_df.join(
            F.broadcast(rows.select(key_hash.alias("key_hash"))),
            key_hash == F.col("key_hash"),
            "semi",
        )

    def _append(self, transaction: Transaction, rows: DataFrame) -> Snapshot:
        self._compact_if_due(transaction.warehouse)
        return transaction.write(self.name, rows)

    def _compact_if_due(self, warehouse: Warehouse) -> None:
        """Compact if due, in a separate commit since the content is unchanged. A commit conflict only postpones it."""
        with suppress(CommitConflict), warehouse.transaction() as transaction:
            if (version := transaction.head(self.name)) is None:
                return
            *appends, base = version.live
            reached_base_size = (
                sum(snapshot.row_count for snapshot in appends) >= base.row_count
            )
            if len(appends) >= (
                self.compact_after if reached_base_size else _MAX_APPENDS
            ):
                # Write in key order to keep range scans on the first key cheap.
                merged_df = self._merged(
                    warehouse.rows(version), version
                ).repartitionByRange(*self.keys)
                transaction.write(
                    self.name, merged_df.sortWithinPartitions(*self.keys), "overwrite"
                )

    def _merged(self, rows: DataFrame, version: Version) -> DataFrame:
        is_single_write = len(version.live) == 1 and version.older is None
        return rows if is_single_write else self.merge(rows, self.keys)
