"""Sources that read tables by name, such as a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarn.errors import NotFound, typed_errors
from tarn.sources.files import Folder
from tarn.sources.schemas import PLATFORM_TABLE_SCHEMAS


class TableSource(Protocol):
    """Interface for reading tables by name."""

    spark: SparkSession

    def read(self, table: str) -> DataFrame:
        """Return the table's current rows. Raises :class:`NotFound` for an unknown table."""


@dataclass(frozen=True)
class ParquetFolder:
    """A folder that stores each table ``t`` as the file or folder ``t.parquet``."""

    spark: SparkSession
    path: str

    def read(self, table: str) -> DataFrame:
        """Read a table. Platform tables use explicit schemas, which avoids schema inference from the Parquet footers."""
        reader = (
            self.spark.read.schema(PLATFORM_TABLE_SCHEMAS[table])
            if table in PLATFORM_TABLE_SCHEMAS
            else self.spark.read
        )
        with typed_errors(f"reading table {table!r}"):
            try:
                return reader.parquet(f"{self.path}/{table}.parquet")
            except AnalysisException as error:
                if error.getCondition() == "PATH_NOT_FOUND":
                    raise NotFound(f"no table {table!r} in {self.path}") from error
                raise

    def table_names(self) -> list[str]:
        """Return all table names in sorted order."""
        return [
            name.removesuffix(".parquet")
            for name in Folder(self.spark, self.path).names("*.parquet")
        ]


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table from a :class:`ParquetFolder`."""
    return ParquetFolder(spark, folder).read(table)


def create_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory records, using Arrow to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
