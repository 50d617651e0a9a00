"""Tests for bounded reads, counts, SQL, summaries and profiles."""

from __future__ import annotations

import pytest

from tarn.catalog.profiles import describe_table, inspect_table, profile_tables
from tarn.errors import (
    InvalidRequest,
    JobFailed,
    NotFound,
    SessionUnavailable,
    typed_errors,
)
from tarn.operators.reads import count_by_filter, count_rows, query_table
from tarn.operators.sql import EXPLAIN_MODES, explain_sql, run_sql, sql_to_dataframe
from tarn.operators.summaries import summarize_table
from tarn.sources.tables import ParquetFolder
from tests.builders import get_physical_plan, collect_sorted_tuples, write_table

ITEMS = [(1, "alpha", 1.5), (2, "Beta", None), (3, None, 3.5), (4, "alpha", 3.5)]


@pytest.fixture
def source(spark, tmp_path):
    schema = "id bigint, name string, val double, `un.set` int, tags array<string>"
    write_table(
        tmp_path,
        "items",
        [dict(zip(("id", "name", "val"), item)) for item in ITEMS],
        schema,
    )
    write_table(tmp_path, "nothing", [], schema)
    return ParquetFolder(spark, str(tmp_path))


def test_filter_and_sort_can_use_unselected_columns(source):
    result = query_table(
        source, "items", ["id"], "name IS DISTINCT FROM 'x'", ["-val", "name"], limit=3
    )
    assert collect_sorted_tuples(result.annotated()) == [
        (1, 3, True),
        (2, 4, True),
        (3, 1, True),
    ]


@pytest.mark.parametrize(
    ("limit", "count", "truncated"), [(3, 3, True), (4, 4, True), (5, 4, False)]
)
def test_page_is_marked_truncated_when_limit_is_reached(
    source, limit, count, truncated
):
    page = query_table(source, "items", order_by=["id"], limit=limit).fetch()
    assert (page.columns, page.row_count, page.truncated) == (
        ["id", "name", "val", "un.set", "tags"],
        count,
        truncated,
    )
    assert page.rows[0] == {
        "id": 1,
        "name": "alpha",
        "val": 1.5,
        "un.set": None,
        "tags": None,
    }


def test_row_numbering_preserves_arbitrary_column_names(source):
    assert query_table(source, "items").numbered().columns == [
        "place",
        "id",
        "name",
        "val",
        "un.set",
        "tags",
    ]


def test_sorted_read_uses_top_k_with_predicate_pushdown_and_column_pruning(source):
    plan = get_physical_plan(
        query_table(source, "items", ["id"], "val > 2", ["-id"]).rows()
    )
    assert "TakeOrderedAndProject" in plan and "GreaterThan(val,2.0)" in plan
    assert "ReadSchema: struct<id:bigint,val:double>" in plan


def test_invalid_queries_raise_instead_of_returning_empty_results(source):
    with pytest.raises(NotFound):
        query_table(source, "missing")
    with pytest.raises(InvalidRequest):
        query_table(source, "items", limit=-1)
    for invalid_options in (
        {"columns": ["nope"]},
        {"order_by": ["-nope"]},
        {"where": "val >"},
    ):
        with pytest.raises(JobFailed):
            query_table(source, "items", **invalid_options)
    with pytest.raises(JobFailed):
        count_rows(source, "items", "nope = 1")


def test_connection_error_maps_to_session_unavailable():
    with pytest.raises(SessionUnavailable), typed_errors("reading"):
        raise ConnectionRefusedError


def test_counts(source):
    assert [
        count_rows(source, "items", where) for where in (None, "val > 2", "val < 0")
    ] == [4, 2, 0]
    assert collect_sorted_tuples(
        count_by_filter(source, "nothing", {"all": None, "big": "val > 2"})
    ) == [("all", 0), ("big", 0)]


def test_sql_binds_parameters_and_leaves_no_temp_views(spark, source):
    statement = "WITH own AS (SELECT id, '{x}' AS text FROM items WHERE name = :name) SELECT * FROM own; "
    tables = {"items": source.read("items")}
    assert collect_sorted_tuples(
        sql_to_dataframe(spark, statement, {"name": "Beta"}, tables)
    ) == [(2, "{x}")]
    assert (
        collect_sorted_tuples(
            sql_to_dataframe(spark, statement, {"name": "' OR true --"}, tables)
        )
        == []
    )
    assert collect_sorted_tuples(
        sql_to_dataframe(spark, "SELECT count(*) FROM items -- comment", tables=tables)
    ) == [(4,)]
    assert not any(table.isTemporary for table in spark.catalog.listTables())


def test_sql_supports_set_operations_and_subqueries(spark, source):
    statement = """
        SELECT id FROM items own WHERE val >= (SELECT avg(val) FROM items WHERE name = own.name)
        UNION (SELECT id FROM items own WHERE NOT EXISTS (SELECT 1 FROM items WHERE val = own.val)
               INTERSECT SELECT id FROM items)
        EXCEPT SELECT 9"""
    assert collect_sorted_tuples(
        sql_to_dataframe(spark, statement, tables={"items": source.read("items")})
    ) == [(2,), (4,)]


def test_sql_errors_raise_job_failed(spark):
    assert run_sql(spark, "SELECT 1 AS one WHERE false").fetch().rows == []
    for statement in ("SELECT nope", "SELEC 1", "SELECT raise_error('boom')"):
        with pytest.raises(JobFailed) as exc_info:
            run_sql(spark, statement).fetch()
        assert exc_info.value.kind == "job_failed"


@pytest.mark.parametrize("mode", EXPLAIN_MODES)
def test_explain_validates_statement_without_executing_it(spark, source, mode):
    tables = {"items": source.read("items")}
    assert "raise_error" in explain_sql(
        spark, "SELECT raise_error(:why) FROM items", {"why": "ran"}, tables, mode
    )
    with pytest.raises(JobFailed):
        explain_sql(spark, "SELECT nope FROM items", tables=tables, mode=mode)


def test_default_summary(source):
    stats = {row[:2]: row[2:] for row in summarize_table(source, "items").collect()}
    val_stats = [
        stats["val", name][0]
        for name in ("count", "mean", "stddev", "min", "25%", "50%", "75%", "max")
    ]
    assert val_stats == pytest.approx(
        [3, 8.5 / 3, (4 / 3) ** 0.5, 1.5, 1.5, 3.5, 3.5, 3.5]
    )
    assert [stats["id", name][0] for name in ("25%", "50%", "75%")] == [1, 2, 3]
    assert [stats["name", name] for name in ("count", "min", "max")] == [
        (3, None),
        (None, "Beta"),
        (None, "alpha"),
    ]
    assert (stats["un.set", "count"], stats["un.set", "50%"], len(stats)) == (
        (0, None),
        (None, None),
        27,
    )


@pytest.mark.parametrize("exact", [True, False])
def test_summary_computes_requested_statistics(source, exact):
    statistics = ["count_distinct", "0%", "99.9%"]
    summary = summarize_table(source, "items", ["val"], statistics, exact)
    assert collect_sorted_tuples(summary, "statistic", "num_value") == [
        ("0%", 1.5),
        ("99.9%", 3.5),
        ("count_distinct", 2),
    ]
    summary = summarize_table(source, "nothing", ["val"], statistics, exact)
    assert collect_sorted_tuples(summary, "statistic", "num_value") == [
        ("0%", None),
        ("99.9%", None),
        ("count_distinct", 0),
    ]


@pytest.mark.parametrize(
    "options",
    [{"statistics": ["mode"]}, {"statistics": ["101%"]}, {"columns": ["tags"]}],
)
def test_invalid_summary_options_are_rejected(source, options):
    with pytest.raises(InvalidRequest):
        summarize_table(source, "items", **options)


def test_describe_table_uses_only_the_schema(source):
    description = describe_table(source, "items")
    assert collect_sorted_tuples(description)[-2:] == [
        (4, "un.set", "int", True),
        (5, "tags", "array<string>", True),
    ]
    assert description.inputFiles() == []


def test_inspect_table_returns_column_profiles_and_sample(source):
    inspection = inspect_table(source, "items", sample_limit=2)
    assert collect_sorted_tuples(
        inspection.columns,
        "ordinal",
        "data_type",
        "filled",
        "distinct_count",
        "max_value",
    ) == [
        (1, "bigint", 4, 4, 4),
        (2, "string", 3, 2, None),
        (3, "double", 3, 2, 3.5),
        (4, "int", 0, 0, None),
        (5, "array<string>", 0, None, None),
    ]
    assert inspection.sample.fetch().truncated


def test_profile_tables_includes_empty_tables(source):
    profiles = profile_tables(source, source.table_names()).filter(
        "column_name = 'name'"
    )
    expected = [("items", 4, 1, 2), ("nothing", 0, 0, 0)]
    assert (
        collect_sorted_tuples(
            profiles, "table_name", "row_count", "null_count", "distinct_estimate"
        )
        == expected
    )


def test_metadata_columns_do_not_overwrite_query_columns(spark):
    annotated = run_sql(
        spark, "SELECT 'Oslo' AS Place, 'no' AS truncated, 1 AS a, 2 AS a"
    ).annotated()
    assert annotated.columns == ["place_", "Place", "truncated", "a", "a", "truncated_"]
    assert collect_sorted_tuples(annotated) == [(1, "Oslo", "no", 1, 2, False)]
