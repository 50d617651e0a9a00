"""Commands for inspecting a table or running a SQL statement."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from tarn.catalog.profiles import describe_table
from tarn.commands.common import (
    WAREHOUSE_HELP,
    AddCommand,
    comma_separated,
    named_value,
    print_page,
    print_rows,
)
from tarn.operators.reads import DEFAULT_LIMIT, count_rows, query_table
from tarn.operators.sql import DEFAULT_ROW_LIMIT, EXPLAIN_MODES, explain_sql, run_sql
from tarn.operators.summaries import summarize_table
from tarn.operators.versioned_sql import bind_tables
from tarn.sources.session_catalog import SessionCatalog
from tarn.sources.tables import ParquetFolder, TableSource
from tarn.sources.warehouse import Warehouse


def register(add: AddCommand) -> None:
    """Register the ``describe``, ``query``, ``count``, ``summarize`` and ``sql`` subcommands."""
    describe = add("describe", _describe_table)
    query = add("query", _query)
    count = add("count", _count)
    summarize = add("summarize", _summarize_table)
    for command in (describe, query, count, summarize):
        command.add_argument("table")
        _add_source_arguments(command)
    for command in (query, summarize):
        command.add_argument(
            "--columns", type=comma_separated, default=[], help="default: all"
        )
    for command in (query, count):
        command.add_argument("--where", help="a SQL condition")
    query.add_argument(
        "--order-by",
        type=comma_separated,
        default=[],
        help="such as --order-by=-price,id",
    )
    query.add_argument("--limit", type=int, default=DEFAULT_LIMIT)
    summarize.add_argument(
        "--statistics",
        type=comma_separated,
        default=[],
        help="such as count,mean,99.9%%",
    )
    summarize.add_argument(
        "--approximate",
        action="store_true",
        help="estimate percentiles, in a single scan",
    )

    sql = add("sql", _run_sql)
    sql.add_argument("statement")
    sql.add_argument(
        "args",
        nargs="*",
        type=named_value,
        metavar="name=value",
        help="values of the :name markers",
    )
    sql.add_argument(
        "--tables",
        type=comma_separated,
        help="the tables of --data that the query reads",
    )
    sql.add_argument("--limit", type=int, default=DEFAULT_ROW_LIMIT)
    sql.add_argument(
        "--explain", choices=EXPLAIN_MODES, help="print the plan instead of running it"
    )
    _add_source_arguments(sql)


def _describe_table(spark: SparkSession, options: Namespace) -> None:
    """List a table's columns."""
    print_rows(describe_table(_create_source(spark, options), options.table))


def _query(spark: SparkSession, options: Namespace) -> None:
    """Query a table with optional column selection, filtering and sorting."""
    source = _create_source(spark, options)
    print_page(
        query_table(
            source,
            options.table,
            options.columns,
            options.where,
            options.order_by,
            options.limit,
        )
    )


def _count(spark: SparkSession, options: Namespace) -> None:
    """Count a table's rows."""
    print(count_rows(_create_source(spark, options), options.table, options.where))


def _summarize_table(spark: SparkSession, options: Namespace) -> None:
    """Show summary statistics for a table."""
    source = _create_source(spark, options)
    print_rows(
        summarize_table(
            source,
            options.table,
            options.columns,
            options.statistics,
            not options.approximate,
        )
    )


def _run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run or explain one SQL statement."""
    source = _create_source(spark, options)
    statement = options.statement
    tables = options.tables and {table: source.read(table) for table in options.tables}
    if options.warehouse and not options.tables:
        statement, tables = bind_tables(source, statement)
    if options.explain:
        print(
            explain_sql(spark, statement, dict(options.args), tables, options.explain)
        )
    else:
        print_page(run_sql(spark, statement, dict(options.args), tables, options.limit))


def _add_source_arguments(command: ArgumentParser) -> None:
    source_group = command.add_mutually_exclusive_group()
    source_group.add_argument(
        "--data", help="folder of Parquet tables; default: the session's catalog"
    )
    source_group.add_argument("--warehouse", help=WAREHOUSE_HELP)


def _create_source(spark: SparkSession, options: Namespace) -> TableSource:
    if options.warehouse:
        return Warehouse(spark, options.warehouse)
    return ParquetFolder(spark, options.data) if options.data else SessionCatalog(spark)
