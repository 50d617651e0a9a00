"""Versioned tables on plain Parquet, for clusters without a table format.

Every write goes to a new folder ``tables/name-<table>/snapshot_id=<id>`` and becomes visible only when its snapshot is
committed to the log. Files are never rewritten or deleted, so an interrupted write leaves every version intact.
A job that computes many snapshots at once writes them to one folder under ``shared``, tagging rows with their snapshot ID.
"""

from __future__ import annotations

import json
import secrets
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, cached_property, lru_cache
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarn.errors import (
    InvalidRequest,
    JobFailed,
    NotFound,
    require_one_of,
    typed_errors,
)
from tarn.functions.identifiers import quoted, top_level, type_to_ddl
from tarn.operators.keyed import union_all
from tarn.session import write_observed
from tarn.sources.files import Folder
from tarn.sources.snapshot_log import Snapshot, SnapshotLog, Version
from tarn.sources.tables import create_dataframe

WRITE_MODES = ("append", "overwrite", "create")


@dataclass(frozen=True)
class ImportedTables:
    """External versioned tables that a warehouse reads in place and can extend with new snapshots.

    ``rows_of`` returns the stored rows of all snapshots of a table, each with the ``snapshot_id`` that wrote it. If
    ``snapshots`` has a ``row_count`` column, scans skip the snapshots that added no rows.
    """

    snapshots: DataFrame
    rows_of: Callable[[str], DataFrame]


@dataclass(frozen=True)
class SharedRows:
    """A reference to one snapshot's rows in a folder written by :meth:`Warehouse.write_shared`."""

    folder: str
    snapshot_id: int
    schema: StructType
    row_count: int


class Warehouse:
    """Versioned tables under ``root``. Without a root it is a read-only view of the imported tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        imported: ImportedTables | None = None,
    ) -> None:
        self.spark = spark
        self.root = root and root.rstrip("/")
        self.log = SnapshotLog(
            spark, root and f"{self.root}/log", imported and imported.snapshots
        )
        self._imported = imported

    def snapshot(
        self, table: str, version: str | None = None, before: datetime | None = None
    ) -> Snapshot:
        """Return the snapshot for ``version``, or if that is null or empty the latest, optionally ``before`` a time."""
        snapshot = self.log.find(table, version, before)
        if snapshot is not None:
            return snapshot
        if self.log.find(table) is None:
            raise NotFound(f"unknown table {table!r}")
        raise NotFound(
            f"table {table!r} has no version "
            + (repr(version) if version else f"before {before}")
        )

    def pin(self, table: str, before: datetime | None = None) -> str:
        """Return the version string that pins a table to its latest snapshot, optionally ``before`` a time."""
        return str(self.snapshot(table, before=before).snapshot_id)

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """Read a table as of ``version``, with that version's schema. Null or empty means the current version."""
        return self.rows(self.log.version_at(self.snapshot(table, version)))

    def added_rows(self, table: str, version: str) -> DataFrame:
        """Read the rows added by one snapshot, excluding those inherited from its ancestors."""
        return self.rows(Version((self.snapshot(table, version),)))

    def rows(self, version: Version) -> DataFrame:
        """Read the rows of a version. Only non-empty snapshots' folders are listed, and filters are pushed down.

        A snapshot with no recorded schema uses that of its nearest live ancestor, falling back to all stored columns.
        """
        schema = get_version_schema(version)
        dfs = list(self._own_rows(version, schema))
        for imported_df in self._imported_rows(version, schema):
            dfs.append(
                imported_df.drop("snapshot_id")
                if schema is None
                else imported_df.to(schema)
            )
        return union_all(dfs) if dfs else self._no_rows.to(schema)

    def rows_of_many(
        self, versions: Iterable[Version], schema: StructType
    ) -> DataFrame:
        """Read multiple versions as ``(version_id, fields)``, with each row as a struct, scanning each source once.

        The versions may belong to different tables. All must have ``schema``, and none may have ``older`` ancestors.
        """
        live_ids = defaultdict(list)
        snapshot_paths = set()
        shared_folders = set()
        sources = {}
        read_imported = self._imported and cache(self._imported.rows_of)
        for version in versions:
            table = version.snapshot.table_name
            for snapshot in (
                snapshot for snapshot in version.live if snapshot.row_count != 0
            ):
                if snapshot.imported:
                    sources[source_key := id(read_imported(table))] = read_imported(
                        table
                    )
                elif snapshot.shared_folder:
                    source_key = "shared"
                    shared_folders.add(snapshot.shared_folder)
                else:
                    source_key = "own"
                    snapshot_paths.add(self.location(table, snapshot.snapshot_id))
                live_ids[source_key, version.snapshot.snapshot_id].append(
                    snapshot.snapshot_id
                )
        if shared_folders:
            sources["shared"] = self.read_shared(shared_folders, schema)
        if snapshot_paths:
            id_from_path = F.regexp_extract(
                "_metadata.file_path", r"snapshot_id=(\d+)/[^/]*$", 1
            ).cast("bigint")
            sources["own"] = (
                self.spark.read.schema(schema)
                .parquet(*snapshot_paths)
                .withColumn("snapshot_id", id_from_path)
            )

        fields = F.struct(*map(top_level, schema.names)).alias("fields")
        dfs = [
            self._no_rows.to(schema).select(
                F.lit(0).cast("bigint").alias("version_id"), fields
            )
        ]
        for source_key, source_df in sources.items():
            records = [
                {"version_id": key[1], "live": ids}
                for key, ids in live_ids.items()
                if key[0] == source_key
            ]
            version_lookup = create_dataframe(
                self.spark, records, "version_id bigint, live array<bigint>"
            )
            version_lookup = version_lookup.selectExpr(
                "version_id", "explode(live) AS snapshot_id"
            )
            rows = source_df.to(_with_snapshot_id(schema)).select("snapshot_id", fields)
            dfs.append(
                rows.join(F.broadcast(version_lookup), "snapshot_id").drop(
                    "snapshot_id"
                )
            )
        return union_all(dfs)

    def write_shared(self, rows: DataFrame) -> str:
        """Write the rows of multiple snapshots, tagged by ``snapshot_id``, to one folder and return its name."""
        folder = uuid.uuid4().hex
        rows.sortWithinPartitions("snapshot_id").write.parquet(
            f"{self.root}/shared/{folder}"
        )
        return folder

    def read_shared(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        """Read all rows in the given shared folders, committed or not, with their ``snapshot_id``."""
        return self.spark.read.schema(_with_snapshot_id(schema)).parquet(
            *(f"{self.root}/shared/{name}" for name in folders)
        )

    def transaction(self) -> Transaction:
        """Start a transaction whose writes become visible atomically."""
        if not self.root:
            raise InvalidRequest("a warehouse without a root folder is read-only")
        return Transaction(self)

    def write(self, table: str, rows: DataFrame, mode: str = "append") -> Snapshot:
        """Write and commit one snapshot."""
        with self.transaction() as transaction:
            staged = transaction.write(table, rows, mode)
        return self.snapshot(table, str(staged.snapshot_id))

    def location(self, table: str, snapshot_id: int) -> str:
        """Return the path of the folder that holds the rows added by a snapshot."""
        return f"{self.root}/{_table_folder(table)}/snapshot_id={snapshot_id}"

    @cached_property
    def _no_rows(self) -> DataFrame:
        return self.spark.range(1).limit(0).select()

    def _own_rows(
        self, version: Version, schema: StructType | None
    ) -> Iterator[DataFrame]:
        if version.snapshot.imported:
            return
        table = version.snapshot.table_name
        managed = [
            snapshot
            for snapshot in version.live
            if not snapshot.imported and snapshot.row_count
        ]
        if paths := [
            self.location(table, snapshot.snapshot_id)
            for snapshot in managed
            if not snapshot.shared_folder
        ]:
            yield self.spark.read.schema(schema).parquet(*paths)
        if shared := {
            str(snapshot.snapshot_id): snapshot.shared_folder
            for snapshot in managed
            if snapshot.shared_folder
        }:
            stored_df = self.read_shared(set(shared.values()), schema)
            yield stored_df.filter(f"snapshot_id IN ({', '.join(shared)})").drop(
                "snapshot_id"
            )
        if version.older is not None:
            folders = (
                self.log.frame()
                .join(version.older, "snapshot_id", "semi")
                .select("shared_folder")
                .dropna()
            )
            if folder_names := [name for (name,) in folders.distinct().collect()]:
                yield self.read_shared(folder_names, schema).join(
                    version.older, "snapshot_id", "semi"
                ).drop("snapshot_id")
        if version.older is not None and Folder(self.spark, self.root).holds(
            _table_folder(table)
        ):
            reader = self.spark.read.schema(_with_snapshot_id(schema))
            stored_df = reader.parquet(f"{self.root}/{_table_folder(table)}")
            yield stored_df.join(version.older, "snapshot_id", "semi").drop(
                "snapshot_id"
            )

    def _imported_rows(
        self, version: Version, schema: StructType | None
    ) -> Iterator[DataFrame]:
        # With no declared schema, it is inferred from the stored rows, so even empty snapshots are read.
        ids = [
            str(snap.snapshot_id)
            for snap in version.live
            if snap.imported and (snap.row_count != 0 or not schema)
        ]
        if ids:
            yield self._imported.rows_of(version.snapshot.table_name).filter(
                f"snapshot_id IN ({', '.join(ids)})"
            )
        if version.older is not None and self._imported is not None:
            yield self._imported.rows_of(version.snapshot.table_name).join(
                version.older, "snapshot_id", "semi"
            )


class Transaction:
    """Writes that are staged immediately but stay invisible until :meth:`commit`, which a ``with`` block calls on success.

    It sees each table as of first access, plus its own writes, so overwriting a table with data derived from it cannot
    silently undo another writer's commit. Threads may share a transaction as long as they write to different tables.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self._staged: list[Snapshot] = []
        self._heads: dict[str, Version | None] = {}
        self._opened: dict[Snapshot, DataFrame] = {}

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            self.commit()

    def head(self, table: str) -> Version | None:
        """Return the table's version as of first access plus any staged writes, or ``None`` if it does not exist."""
        if table not in self._heads:
            snapshot = self.warehouse.log.find(table)
            self._heads.setdefault(
                table, snapshot and self.warehouse.log.version_at(snapshot)
            )
        return self._heads[table]

    def version(self, table: str, version: str | None = None) -> Version:
        """Resolve the version that :meth:`read` would read."""
        head = None if version else self.head(table)
        return head or self.warehouse.log.version_at(
            self.warehouse.snapshot(table, version)
        )

    def read(self, table: str, version: str | None = None) -> DataFrame:
        """Read a table like :meth:`Warehouse.read`, defaulting to :meth:`head` if no version is given."""
        head = None if version else self.head(table)
        snapshot = head.snapshot if head else self.warehouse.snapshot(table, version)
        if snapshot not in self._opened:
            self._opened[snapshot] = self.warehouse.rows(
                head or self.warehouse.log.version_at(snapshot)
            )
        return self._opened[snapshot]

    def write(
        self,
        table: str,
        rows: DataFrame,
        mode: str = "append",
        run_id: str | None = None,
        is_empty: bool = False,
    ) -> Snapshot:
        """Write ``rows`` as the table's next snapshot, counting them in the same job.

        ``create`` fails if the table exists; the other modes create it if needed. An append may add or omit columns,
        and its values are cast to the table's types following SQL ``INSERT`` rules. If ``rows`` is known to be empty,
        pass ``is_empty`` to stage the snapshot without running a job or writing a file.
        """
        require_one_of("mode", mode, WRITE_MODES)
        if "snapshot_id" in map(str.lower, rows.columns):
            raise InvalidRequest(
                "the column name snapshot_id is reserved in versioned tables"
            )
        head = self.head(table)
        if head and mode == "create":
            raise JobFailed(f"table {table!r} already exists")
        base = head if mode == "append" else None
        snapshot_id = secrets.randbits(63)
        with typed_errors(f"writing table {table!r}"):
            if base:
                rows = _align_to_table_schema(
                    rows,
                    _parse_schema_json(base.snapshot.schema_json)
                    or self.warehouse.rows(base).schema,
                )
            row_count = (
                0
                if is_empty
                else write_observed(rows, self.warehouse.location(table, snapshot_id))[
                    "rows"
                ]
            )
        return self._stage(
            Snapshot(
                snapshot_id,
                table,
                None,
                mode,
                None,
                _schema_to_json(rows.schema),
                run_id,
                row_count,
            )
        )

    def adopt(
        self, table: str, rows: SharedRows, mode: str, run_id: str | None = None
    ) -> Snapshot | None:
        """Stage stored rows as the table's next snapshot, or return ``None`` if :meth:`write` would cast or reject them."""
        require_one_of("mode", mode, WRITE_MODES)
        head = self.head(table)
        schema_json = _schema_to_json(rows.schema)
        if head and mode == "create":
            return None
        if (
            head
            and mode == "append"
            and _parse_schema_json(head.snapshot.schema_json)
            != _parse_schema_json(schema_json)
        ):
            return None
        storage_info = {"row_count": rows.row_count, "shared_folder": rows.folder}
        return self._stage(
            Snapshot(
                rows.snapshot_id,
                table,
                None,
                mode,
                None,
                schema_json,
                run_id,
                **storage_info,
            )
        )

    def discard(self, *tables: str) -> None:
        """Roll back the staged writes to the given tables and clear their cached heads."""
        self._staged = [
            snapshot for snapshot in self._staged if snapshot.table_name not in tables
        ]
        self._heads = {
            table: head for table, head in self._heads.items() if table not in tables
        }

    def commit(self) -> None:
        """Make all staged writes visible, in the order they were made."""
        if self._staged:
            self.warehouse.log.commit(self._staged)
        self._staged, self._heads = [], {}

    def _stage(self, snapshot: Snapshot) -> Snapshot:
        """Stage a snapshot as its table's new head, with the previous head as its parent."""
        table = snapshot.table_name
        head = self.head(snapshot.table_name)
        snapshot = replace(snapshot, parent_id=head and head.snapshot.snapshot_id)
        base = head if snapshot.operation == "append" else None
        self._heads[table] = (
            Version((snapshot, *base.live), base.older)
            if base
            else Version((snapshot,))
        )
        self._staged.append(snapshot)
        return snapshot


def get_version_schema(version: Version) -> StructType | None:
    """Return the latest schema recorded by a version's live snapshots, if any."""
    return next(
        filter(
            None,
            (_parse_schema_json(snapshot.schema_json) for snapshot in version.live),
        ),
        None,
    )


def _with_snapshot_id(schema: StructType) -> StructType:
    return StructType([*schema, StructField("snapshot_id", LongType())])


@lru_cache(maxsize=1024)
def _parse_schema_json(schema_json: str | None) -> StructType | None:
    """Parse a snapshot's recorded schema, or return ``None`` if the JSON is missing, empty or malformed."""
    try:
        columns = [
            f"{quoted(column['name'])} {column['type']}"
            for column in json.loads(schema_json)
        ]
    except (TypeError, ValueError, KeyError, AttributeError):
        return None
    return StructType.fromDDL(", ".join(columns)) if columns else None


def _schema_to_json(schema: StructType) -> str:
    return json.dumps(
        [
            {"name": field.name, "type": type_to_ddl(field.dataType), "nullable": True}
            for field in schema
        ]
    )


def _align_to_table_schema(rows: DataFrame, table: StructType) -> DataFrame:
    """Align ``rows`` to the table's schema, placing any new columns last."""
    if _schema_to_json(rows.schema) == _schema_to_json(table):
        return rows
    table_columns = {name.lower() for name in table.names}
    return rows.to(
        StructType(
            [
                *table,
                *(
                    field
                    for field in rows.schema
                    if field.name.lower() not in table_columns
                ),
            ]
        )
    )


def _table_folder(table: str) -> str:
    """Return a table's relative path. The prefix prevents path traversal (``..``) and hidden folders (``_x``)."""
    return f"tables/name-{quote(table, safe='')}"
