"""Tests for versioned warehouse tables and the keyed tables built on them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tarn.errors import CommitConflict, InvalidRequest, JobFailed
from tarn.sources import files, keyed_table
from tarn.sources.keyed_table import KeyedTable, add_up, keep_latest
from tarn.sources.warehouse import ImportedTables, Warehouse
from tests.builders import (
    at,
    frame,
    schema_json,
    snapshot,
    table,
    collect_sorted_tuples,
)


def ids(spark, *values):
    return frame(spark, "id bigint", [(value,) for value in values])


def read_ids(warehouse, version=None, name="t"):
    return [
        value for (value,) in collect_sorted_tuples(warehouse.read(name, version), "id")
    ]


@pytest.fixture
def imported(spark):
    """Build imported tables with one row per snapshot, where id equals snapshot_id.

    Snapshot 99 was never committed, and snapshot 70 has expired.
    """
    base_schema = schema_json(("id", "bigint"))
    evolved_schema = schema_json(("id", "bigint"), ("note", "string"), ("new", "date"))
    snapshots_df = table(
        spark,
        "table_snapshots",
        snapshot(50, None, "create", 1, schema_json=base_schema),
        snapshot(40, 50, "append", 2, schema_json=base_schema),
        snapshot(30, 50, "append", 3, schema_json=None),
        snapshot(10, 30, "overwrite", 4, schema_json=base_schema),
        snapshot(20, 10, "append", 4, schema_json=evolved_schema),
        snapshot(60, 70, "append", 10**8, table_name="broken", schema_json="not json"),
    )
    rows = [
        (snapshot_id, snapshot_id, "x")
        for snapshot_id in (10, 20, 30, 40, 50, 60, 70, 99)
    ]
    rows_df = frame(spark, "snapshot_id bigint, id bigint, note string", rows)
    return ImportedTables(snapshots_df, lambda _: rows_df)


def test_versioned_read_uses_snapshot_schema(spark, imported):
    warehouse = Warehouse(spark, imported=imported)
    assert (
        warehouse.read("t", "40").columns == warehouse.read("t", "30").columns == ["id"]
    )
    assert warehouse.read("broken").columns == ["id", "note"]
    assert warehouse.read("t").dtypes == [
        ("id", "bigint"),
        ("note", "string"),
        ("new", "date"),
    ]
    with pytest.raises(InvalidRequest):
        warehouse.transaction()


def test_all_write_modes_preserve_earlier_versions(spark, warehouse):
    writes = [("create", [1]), ("append", [2, 2]), ("overwrite", []), ("append", [3])]
    snapshots = [
        warehouse.write("t", ids(spark, *values), mode) for mode, values in writes
    ]
    with pytest.raises(JobFailed, match="already exists"):
        warehouse.write("t", ids(spark, 9), "create")

    reopened = Warehouse(spark, warehouse.root)
    assert [read_ids(reopened, str(snap.snapshot_id)) for snap in snapshots] == [
        [1],
        [1, 2, 2],
        [],
        [3],
    ]
    assert [(snap.operation, snap.row_count) for snap in snapshots] == [
        (mode, len(values)) for mode, values in writes
    ]
    assert [snap.parent_id for snap in snapshots] == [
        None,
        *(snap.snapshot_id for snap in snapshots[:-1]),
    ]
    assert all(
        f"snapshot_id={snapshots[-1].snapshot_id}" in path
        for path in reopened.read("t").inputFiles()
    )


def test_appends_evolve_schema_by_column_name(spark, warehouse):
    initial_snapshot = warehouse.write(
        "t", frame(spark, "id bigint, note string", [(1, "a")])
    )
    warehouse.write("t", frame(spark, "extra struct<`a b`: int>, ID int", [((7,), 2)]))
    assert collect_sorted_tuples(warehouse.read("t")) == [
        (1, "a", None),
        (2, None, (7,)),
    ]
    assert warehouse.read("t", str(initial_snapshot.snapshot_id)).columns == [
        "id",
        "note",
    ]
    with pytest.raises(JobFailed):
        warehouse.write("t", frame(spark, "id string", [("three",)]))
    with pytest.raises(InvalidRequest):
        warehouse.write("t", frame(spark, "snapshot_id bigint", [(1,)]))


def test_uncommitted_writes_are_not_visible_outside_transaction(spark, warehouse):
    warehouse.write("t", ids(spark, 1))
    with pytest.raises(KeyboardInterrupt), warehouse.transaction() as transaction:
        transaction.write("t", ids(spark, 2))
        transaction.write("other", ids(spark, 3))
        assert collect_sorted_tuples(transaction.read("t")) == [(1,), (2,)]
        raise KeyboardInterrupt
    warehouse.write("t", ids(spark, 4))
    assert read_ids(warehouse) == [1, 4] and warehouse.log.find("other") is None


def test_concurrent_appends_are_all_committed(spark, warehouse):
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                lambda value: Warehouse(spark, warehouse.root).write(
                    "t", ids(spark, value)
                ),
                range(8),
            )
        )
    assert read_ids(warehouse) == list(range(8))


@pytest.mark.parametrize("modes", [["create"], ["overwrite"], ["append", "overwrite"]])
def test_create_or_overwrite_conflicts_with_concurrent_commit(spark, warehouse, modes):
    stale_transaction = warehouse.transaction()
    for mode in modes:
        stale_transaction.write("t", ids(spark, 1), mode)
    Warehouse(spark, warehouse.root).write("t", ids(spark, 2))
    with pytest.raises(CommitConflict):
        stale_transaction.commit()
    assert read_ids(warehouse) == [2]


@pytest.mark.parametrize("name", ["../../escape", "_hidden", "größe *?[x]", ""])
def test_unsafe_table_names_resolve_under_warehouse_root(spark, warehouse, name):
    written_snapshot = warehouse.write(name, ids(spark, 1))
    assert read_ids(warehouse, name=name) == [1]
    assert Path(
        warehouse.location(name, written_snapshot.snapshot_id)
    ).resolve().parents[2] == Path(warehouse.root)


def test_keyed_table_merges_out_of_order_upserts_and_compacts(spark, warehouse):
    target_table = KeyedTable("k", ("id",), keep_latest("seen"), compact_after=3)
    duplicate_rows = [(2, 1, "a"), (2, 1, "a")]
    for batch in (
        [(1, 5, "new")],
        [(1, 2, "late"), *duplicate_rows],
        [(2, 3, "b")],
        [(3, 1, "c")],
        [(1, 1, "old")],
    ):
        with warehouse.transaction() as transaction:
            target_table.upsert(
                transaction, frame(spark, "id int, seen int, text string", batch)
            )
    assert collect_sorted_tuples(target_table.read(warehouse)) == [
        (1, 5, "new"),
        (2, 3, "b"),
        (3, 1, "c"),
    ]
    assert [snap.operation for snap in warehouse.transaction().head("k").live] == [
        "append",
        "overwrite",
    ]


def test_insert_unseen_makes_counting_idempotent(spark, warehouse):
    seen_table = KeyedTable("seen", ("id",))
    counts_table = KeyedTable("counts", ("odd",), add_up)
    for batch in ([1, 2, 2], [], [1, 2, 2], [2, 3]):
        with warehouse.transaction() as transaction:
            inserted_df = seen_table.insert_unseen(transaction, ids(spark, *batch))
            counts_table.upsert(
                transaction, inserted_df.selectExpr("id % 2 AS odd", "1 AS n")
            )
    assert collect_sorted_tuples(counts_table.read(warehouse)) == [(0, 1), (1, 2)]


@pytest.mark.parametrize(("bound", "looked_at"), [(3, 2), (2, 995)])
def test_small_batch_keys_are_broadcast_to_filter_large_table(
    spark, warehouse, monkeypatch, bound, looked_at
):
    monkeypatch.setattr(keyed_table, "BROADCAST_KEYS", bound)
    seen_table = KeyedTable("seen", ("id",))
    batch_df = frame(spark, "id int", [(5,), (900,), (2000,)])
    with warehouse.transaction() as transaction:
        seen_table.upsert(transaction, spark.range(1000))
        assert seen_table.nearby(transaction, batch_df).count() == looked_at
        assert collect_sorted_tuples(
            seen_table.insert_unseen(transaction, batch_df)
        ) == [(2000,)]


@pytest.mark.parametrize(
    ("ranged", "named", "looked_at"), [(2, 2, 4), (1, 2, 103), (1, 1, 300)]
)
def test_state_lookup_prunes_logs_absent_from_batch(
    spark, warehouse, monkeypatch, ranged, named, looked_at
):
    for name, threshold in {
        "BROADCAST_KEYS": 0,
        "RANGED_VALUES": ranged,
        "NAMED_VALUES": named,
    }.items():
        monkeypatch.setattr(keyed_table, name, threshold)
    state_table = KeyedTable("states", ("log_id", "id"))
    batch_df = frame(
        spark, "log_id string, id bigint", [("a'", 97), ("a'", 99), ("z", 0)]
    )
    with warehouse.transaction() as transaction:
        state_table.upsert(
            transaction,
            spark.range(100).selectExpr(
                "explode(array(\"a'\", 'm', 'z')) AS log_id", "id"
            ),
        )
        assert state_table.nearby(transaction, batch_df).count() == looked_at


def test_commit_warns_when_filesystem_lacks_atomic_rename(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(files, "_ATOMIC_RENAME", ("hdfs",))
    with pytest.warns(files.UnsafeCommitWarning, match="one process at a time"):
        warehouse.write("t", spark.range(1))
