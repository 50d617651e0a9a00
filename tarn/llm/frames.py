"""DataFrame utilities shared by the operators: column handling, Arrow UDFs and materialized intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from tarn.session import (
    limit_arrow_batch_size,
    scratch_scope,
    new_scoped_scratch_dir,
    write_observed,
)

ROW_KEY = ["row_id", "row_hash"]
ROW_KEY_SCHEMA = "row_id bigint, row_hash bigint"
SPANS_TYPE = "array<struct<start: int, end: int>>"
NON_SPACE = r"[^\x20\x09-\x0D]"
MIN_LONG = -(2**63)

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give all columns except ``doc_id`` and ``text`` temporary names while ``operator`` runs, then restore them."""

    @wraps(operator)
    def wrapper(documents: DataFrame, *args: Any, **kwargs: Any) -> DataFrame:
        aliases = _temporary_column_names(documents)
        result = operator(
            documents.toDF(*aliases).withColumn("text", F.col("text").cast("string")),
            *args,
            **kwargs,
        )
        added_columns = [name for name in result.columns if name not in aliases]
        restored_columns = [
            F.col(alias).alias(name)
            for alias, name in aliases.items()
            if name.lower() not in added_columns
        ]
        return result.select(*restored_columns, *added_columns)

    return wrapper


def apply_text_operator(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame], text: str = "text"
) -> DataFrame:
    """Apply ``operator`` and return only the input columns, taking the text from the output column named by ``text``.

    A numeric ``n_chars`` column is recomputed for rows whose text changed.
    """
    aliases = _temporary_column_names(documents)
    columns = {alias: F.col(alias) for alias in aliases} | {"text": F.col(text)}
    for alias, field in zip(aliases, documents.schema):
        if field.name == "n_chars" and isinstance(field.dataType, NumericType):
            length = F.length(text).cast(field.dataType)
            columns[alias] = F.when(
                F.col("text").eqNullSafe(F.col(text)), F.col(alias)
            ).otherwise(length)
    return operator(documents.toDF(*aliases)).select(
        *(columns[alias].alias(name) for alias, name in aliases.items())
    )


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, casting ``text`` to string."""
    return documents.toDF(*_temporary_column_names(documents)).select(
        "doc_id", F.col("text").cast("string")
    )


def with_row_key(documents: DataFrame) -> DataFrame:
    """Add a join key for attaching results, even when ids are null or duplicated. Null ids sort first."""
    row_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MIN_LONG))
    return documents.withColumns({"row_id": row_id, "row_hash": F.xxhash64("text")})


def join_on_row_key(keyed_df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    """Join a narrow ``results_df`` back to its documents on the row key.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return keyed_df.join(results_df.hint("shuffle_hash"), ROW_KEY, how)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch of ``rows``. It must return the columns of ``schema`` in order."""
    limit_arrow_batch_size(rows.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(list(kernel(batch)), schema=output_schema)

    return rows.mapInArrow(process_batches, schema)


def column_udf(
    spark: SparkSession,
    prepare: Callable[[], Callable[[pa.Array], pa.Array]],
    result: str,
) -> Callable:
    """Create a single-column Arrow UDF. Each task calls ``prepare`` once to build the function applied to its batches."""
    limit_arrow_batch_size(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or prepare()
            yield kernel(batch)
            # Workers are reused across tasks and would otherwise retain their peak Arrow memory allocation.
            pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter and projection that uses it.
    return F.arrow_udf(process_batches, result).asNondeterministic()


class MaterializedFrame:
    """A DataFrame materialized to a new table in the shared scratch directory, so it survives executor loss.

    Upstream shuffle files are deleted right after the write, so a pipeline's peak disk usage is that of its largest
    step rather than the sum of all steps. ``observed`` holds the ``rows`` count and the aggregates given as ``metrics``.
    """

    def __init__(self, frame: DataFrame, **metrics: Column) -> None:
        spark = frame.sparkSession
        self._path = new_scoped_scratch_dir(spark)
        with session_settings(spark, _MATERIALIZE_CONF):
            self.observed = write_observed(frame, self._path, **metrics)
        self.rows = spark.read.schema(frame.schema).parquet(self._path)

    def release(self) -> None:
        """Delete the materialized table. It must not be read afterwards."""
        sc = self.rows.sparkSession.sparkContext
        table_path = sc._jvm.org.apache.hadoop.fs.Path(self._path)
        table_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(table_path, True)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> MaterializedFrame:
    """Materialize the result of ``compute``. Its intermediate tables are deleted afterwards, even on failure."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(MaterializedFrame, compute())


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring the previous values on exit."""
    with ExitStack() as stack:
        for name, value in values.items():
            if (previous := spark.conf.get(name, None)) is None:
                stack.callback(spark.conf.unset, name)
            else:
                stack.callback(spark.conf.set, name, previous)
            spark.conf.set(name, value)
        yield


def _temporary_column_names(documents: DataFrame) -> dict[str, str]:
    """Map temporary aliases to original names, in column order. The aliases avoid collisions with operator output.

    If several columns are named ``doc_id`` or ``text``, the first one is used.
    """
    aliases = {}
    for index, name in enumerate(documents.columns):
        is_operator_input = (
            name.lower() in ("doc_id", "text") and name.lower() not in aliases
        )
        aliases[name.lower() if is_operator_input else f"carried_{index}"] = name
    return aliases
