"""Ad hoc reports, written in SQL and run through the SQL entry point."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tarn.operators import sql
from tarn.plans.adhoc import statements
from tarn.sources.tables import read_table

logger = logging.getLogger(__name__)


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 orders by quantity returned in large line items, using a row-limited, parameterized query."""
    args = {"min_quantity": 30, "flag": "R"}
    tables = {"lineitem": read_table(spark, data_dir, "lineitem")}
    logger.debug(
        "the statement is valid: %s",
        sql.explain_sql(spark, statements.LARGE_RETURNS, args, tables),
    )
    return sql.run_sql(spark, statements.LARGE_RETURNS, args, tables).annotated()


def revenue_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line item counts and discounted revenue by customer nation."""
    return _run_report(
        spark,
        data_dir,
        statements.REVENUE_BY_NATION,
        ["lineitem", "orders", "customer", "nation"],
    )


def documents_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of documents and their labels."""
    return _run_report(
        spark, data_dir, statements.DOCUMENTS_AND_LABELS, ["documents", "labels"]
    )


def orders_by_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders with and without a returned line item, by priority."""
    return _run_report(
        spark, data_dir, statements.ORDERS_BY_RETURN, ["orders", "lineitem"]
    )


def parts_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the part count and mean price per price band, including empty bands."""
    return _run_report(
        spark, data_dir, statements.PARTS_BY_PRICE_BAND, ["part"], cell=500
    )


def daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users by day and event type."""
    return _run_report(spark, data_dir, statements.DAILY_USERS, ["events"])


def quantity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line item counts and quantity by return flag and line status, with all subtotals."""
    return _run_report(spark, data_dir, statements.QUANTITY_CUBE, ["lineitem"])


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's top three orders by total price, with their ranks."""
    return _run_report(spark, data_dir, statements.LARGEST_ORDERS, ["orders"])


def customer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the union, intersection and difference of the customers who ordered in 1996 and in 1997."""
    return _run_report(spark, data_dir, statements.CUSTOMER_SETS, ["orders"])


def order_expressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate string, date and numeric expressions for each order."""
    return _run_report(spark, data_dir, statements.ORDER_EXPRESSIONS, ["orders"])


def hourly_json_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly event counts and statistics for the integer JSON property ``k``."""
    return _run_report(spark, data_dir, statements.HOURLY_JSON_METRICS, ["events"])


def array_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length, positive element count, sum and maximum of each embedding."""
    return _run_report(spark, data_dir, statements.ARRAY_METRICS, ["embeddings"])


def orders_above_customer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total price exceeds the customer's average."""
    return _run_report(
        spark, data_dir, statements.ORDERS_ABOVE_CUSTOMER_MEAN, ["orders"]
    )


def _run_report(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    tables: Sequence[str],
    **args: object,
) -> DataFrame:
    return sql.sql_to_dataframe(
        spark,
        statement,
        args,
        {table: read_table(spark, data_dir, table) for table in tables},
    )
