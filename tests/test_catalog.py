from __future__ import annotations

import pytest

from tarn.catalog.search import describe_tables, find_tables, list_namespaces
from tarn.errors import NotFound
from tests.builders import frame, schema_json, snapshot, table, collect_sorted_tuples


@pytest.fixture
def catalog(spark):
    names = [
        "lake.a.Raw_x",
        "lake.a.raw.dotted",
        "lake.b.raw_y",
        "other.a.raw_z",
        "raw_unqualified",
    ]
    return table(
        spark,
        "catalog_tables",
        *({"table_name": name, "partition_columns": ["day", None]} for name in names),
    )


def test_find_tables_by_namespace_and_pattern(spark, catalog):
    snapshots = table(
        spark, "table_snapshots", snapshot(1, None, "create", 0, "lake.a.Raw_x")
    )

    def search_tables(**options):
        return collect_sorted_tuples(
            find_tables(catalog, snapshots, **options), "short_name", "snapshot_id"
        )

    assert search_tables(pattern="raw_*") == [
        ("Raw_x", 1),
        ("raw_y", None),
        ("raw_z", None),
    ]
    assert search_tables(namespace="lake.a") == [("Raw_x", 1), ("raw.dotted", None)]
    assert search_tables(namespace="a", pattern="*z") == [("raw_z", None)]
    assert search_tables(namespace="b", pattern="nothing") == []
    with pytest.raises(NotFound):
        search_tables(namespace="missing")
    assert collect_sorted_tuples(list_namespaces(catalog, "A")) == [
        ("lake", "a", 2, 0),
        ("other", "a", 1, 0),
    ]


def test_describe_tables_uses_only_current_schema(spark, catalog):
    snapshots = table(
        spark,
        "table_snapshots",
        snapshot(
            1,
            None,
            "create",
            0,
            "lake.a.Raw_x",
            schema_json='[7, {"name": "day", "type": "date"}]',
        ),
        snapshot(
            2, None, "create", 0, "lake.b.raw_y", schema_json=schema_json(("id", "int"))
        ),
        snapshot(
            3, 2, "append", 1, "lake.b.raw_y", schema_json='{"name": "not a list"}'
        ),
    )
    actual = collect_sorted_tuples(
        describe_tables(catalog, snapshots).drop("table_name")
    )
    assert actual == [(1, None, None, None, False), (2, "day", "date", None, True)]
