"""Tests for SQL statements that reference warehouse tables and versions directly."""

from __future__ import annotations

import pytest

from tarn.errors import JobFailed
from tarn.operators.versioned_sql import versioned_sql
from tests.builders import collect_sorted_tuples

NUMBERS_TABLE = "lake.raw.numbers"


@pytest.fixture
def first(spark, warehouse):
    initial_snapshot = warehouse.write(NUMBERS_TABLE, spark.range(2))
    warehouse.write(NUMBERS_TABLE, spark.range(2, 3).selectExpr("id", "'new' AS note"))
    return initial_snapshot.snapshot_id


def test_time_travel_queries_use_schema_of_each_version(warehouse, first):
    join_query = f"SELECT * FROM {NUMBERS_TABLE} now LEFT JOIN LAKE.raw.`numbers` /* then */ version as of {first} USING (id)"
    assert collect_sorted_tuples(versioned_sql(warehouse, join_query)) == [
        (0, None),
        (1, None),
        (2, "new"),
    ]
    pinned_df = versioned_sql(
        warehouse, f"TABLE {NUMBERS_TABLE} FOR VERSION AS OF '{first}'"
    )
    assert (pinned_df.columns, pinned_df.count()) == (["id"], 2)
    qualified_query = f"SELECT numbers.id, {NUMBERS_TABLE}.note FROM {NUMBERS_TABLE} WHERE id > :least"
    assert collect_sorted_tuples(
        versioned_sql(warehouse, qualified_query, {"least": 1})
    ) == [(2, "new")]


def test_snapshots_metadata_table_can_be_queried(warehouse, first):
    snapshots_df = versioned_sql(
        warehouse,
        f"SELECT operation, parent_id, row_count FROM {NUMBERS_TABLE}.snapshots",
    )
    assert collect_sorted_tuples(snapshots_df) == [
        ("append", first, 1),
        ("create", None, 2),
    ]


def test_literals_comments_and_column_names_are_not_rewritten(spark, warehouse, first):
    warehouse.write("place", spark.range(1))
    statement = f"""WITH numbers AS (SELECT '{NUMBERS_TABLE} VERSION AS OF 1 {{x}}' AS Place) -- {NUMBERS_TABLE} VERSION AS OF 2
                    SELECT Place, (SELECT count(*) FROM {NUMBERS_TABLE}) AS `{NUMBERS_TABLE}`, (TABLE place) AS truncated
                    FROM numbers"""
    result_df = versioned_sql(warehouse, statement)
    assert result_df.columns == ["Place", NUMBERS_TABLE, "truncated"]
    assert collect_sorted_tuples(result_df) == [
        (f"{NUMBERS_TABLE} VERSION AS OF 1 {{x}}", 3, 0)
    ]


def test_supports_describe_explain_and_show_statements(warehouse, first):
    assert collect_sorted_tuples(
        versioned_sql(warehouse, f"DESCRIBE TABLE {NUMBERS_TABLE}"), "col_name"
    ) == [("id",), ("note",)]
    assert (
        "Scan parquet"
        in versioned_sql(warehouse, f"EXPLAIN FORMATTED SELECT * FROM {NUMBERS_TABLE}")
        .first()
        .plan
    )
    assert ("default",) in collect_sorted_tuples(
        versioned_sql(warehouse, "SHOW NAMESPACES")
    )


@pytest.mark.parametrize(
    "source",
    [
        "lake.raw.missing",
        "lake.raw.missing.snapshots",
        f"{NUMBERS_TABLE} VERSION AS OF 7",
        f"{NUMBERS_TABLE}.id",
    ],
)
def test_unknown_table_or_version_raises_job_failed(warehouse, first, source):
    with pytest.raises(JobFailed) as exc_info:
        versioned_sql(warehouse, f"SELECT * FROM {source}")
    assert exc_info.value.kind == "job_failed"
