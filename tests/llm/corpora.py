"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tarn.session import new_scratch_dir
from tarn.sources.tables import create_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 345",
    "\ufeffÉtÉ İstanbul ΟΔΟΣ straße 漢字かな 😀😀 e\u0301\u00a0no\u2003break\x00nul",
    "a" * 700,
    "ab " * 300,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic sentences that are unlikely to contain duplicate word n-grams."""
    syllables = ["ba", "ko", "lé", "mi", "nu", "or", "pa", "ße", "ti", "vu", "ña", "ze"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]
    return " ".join(
        word + "." * (i % 8 == 7 or i == n_words - 1) for i, word in enumerate(words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return rows_of(spark, list(enumerate(texts)))


def rows_of(
    spark: SparkSession,
    rows: Sequence[tuple[int | None, str | None]],
    id_column: str = "doc_id",
) -> DataFrame:
    """Create a DataFrame with three partitions from (ID, text) pairs."""
    records = [{id_column: row_id, "text": text} for row_id, text in rows]
    return create_dataframe(
        spark, records, f"{id_column} bigint, text string"
    ).repartition(3)


def collect_column(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [
        row[1]
        for row in sorted(df.select("doc_id", column).collect(), key=lambda row: row[0])
    ]


def read_texts(
    data_dir: Path, table: str = "documents", id_column: str = "doc_id"
) -> list[str | None]:
    """Read a table's texts in ID order. IDs are assumed to be sequential from 0."""
    return (
        pq.read_table(data_dir / f"{table}.parquet")
        .sort_by(id_column)["text"]
        .to_pylist()
    )


def list_scratch_tables(spark: SparkSession) -> set[Path]:
    """Return the paths of the session's tables in the shared scratch directory."""
    return set(Path(new_scratch_dir(spark, "unused")).parent.glob("*"))


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Arrow batch size so that a small corpus spans many batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
