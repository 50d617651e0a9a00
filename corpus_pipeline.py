"""Corpus pipeline from raw documents to token ids: clean, deduplicate, decontaminate, sanitize and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents`` and
``benchmark`` tables. All stages but the last preserve the input columns, regardless of their names, and stages that
modify the text also update ``n_chars``. Text is never truncated, nulls in other columns pass through, and empty input
produces empty output.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tarn.llm.decontamination import find_contamination
from tarn.llm.frames import apply_text_operator, materialize_with_cleanup
from tarn.llm.jobs import check_round_trip
from tarn.llm.quality import apply_quality_rules
from tarn.llm.sanitization import sanitize
from tarn.llm.similarity import near_duplicate_groups
from tarn.session import build_session, scratch_scope
from tarn.sources.tables import read_table


def clean_and_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty text. Does not deduplicate."""
    return apply_text_operator(
        docs, lambda df: apply_quality_rules(df).filter("kept"), text="cleaned"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest id. Texts without words are not grouped."""
    return apply_text_operator(
        docs, lambda df: near_duplicate_groups(df).filter("is_first")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row that shares an n-gram with the benchmark, including duplicates. Null and empty text is kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return apply_text_operator(
        docs, lambda df: find_contamination(df, benchmark_df).filter("NOT contaminated")
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and terms that reveal them. All rows are kept; null and empty text is unchanged."""
    return apply_text_operator(docs, sanitize, text="sanitized")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, ids, n_tokens, round_trip)`` per row, including duplicates. Null or empty text has no ids."""
    return check_round_trip(docs)


STAGES = [
    ("quality_rules", clean_and_filter),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", hide_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory.

    Only the final output is retained, so a completed run leaves no unsanitized text behind.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir)
        )
        if previous_output:
            previous_output.release()
        docs = stage_output.rows
        previous_output = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    with scratch_scope(session := build_session("corpus-pipeline")):
        run(session, arguments.data_dir).write.parquet(arguments.output)
