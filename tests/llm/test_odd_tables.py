"""Contract tests for how operators and stages handle columns, empty tables, null IDs and duplicate rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tarn.llm import frames, jobs
from tarn.llm.decontamination import find_contamination
from tarn.llm.frames import select_id_and_text
from tarn.llm.languages import identify_languages, train_language_model
from tarn.llm.pieces import encode_pieces
from tarn.llm.quality import apply_quality_rules
from tarn.llm.sanitization import sanitize
from tarn.llm.sentence_spans import remove_repeated_sentences
from tarn.llm.sharding import assign_shards
from tarn.llm.similarity import near_duplicate_groups
from tarn.llm.suffix_ranks import remove_repeated_bytes
from tests.builders import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, rows_of

OPERATORS = {
    "shard": lambda df: assign_shards(df, 2),
    "sanitized": sanitize,
    "ids": lambda df: encode_pieces(df, jobs.PIECE_MODEL, chunk_chars=100),
    "component_id": near_duplicate_groups,
    "kept_bytes": remove_repeated_bytes,
    "deduplicated": remove_repeated_sentences,
    "contaminated": lambda df: find_contamination(
        df, select_id_and_text(df).toDF("item_id", "text")
    ),
    "kept": apply_quality_rules,
    "lang_pred": lambda df: identify_languages(
        df, train_language_model(select_id_and_text(df).toDF("lang", "text"))
    ),
}
BUILT_IN_ONLY_OPERATORS = ("shard", "sanitized", "kept")
# Column names that the operators use internally, names that need quoting, and a case variant of "text".
INTERNAL_COLUMNS = [
    "row_id",
    "row_hash",
    "row_no",
    "key_range",
    "words",
    "lines",
    "found",
    "verdict",
    "leader",
    "term",
]
INTERNAL_COLUMNS += ["identifiers", "carried_0", "block", "a.b", "odd `name`", "TEXT"]
RESULT_COLUMNS = [*OPERATORS, "n_words", "cleaned", "spans", "is_first", "decoded"]


def make_edge_case_df(spark, extra_columns):
    # The email address is synthetic.
    text = f"{generate_text(random.Random(24), 50)} Write to someone@mail.test."
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, text),
        (20, text),
        (20, text),
        (20, "Another text."),
    ]
    return rows_of(spark, rows).select(
        "*", *(F.when(F.col("doc_id") > 3, name).alias(name) for name in extra_columns)
    )


@pytest.fixture
def empty(spark, tmp_path):
    rows_of(spark, []).write.parquet(str(tmp_path / "empty"))
    return spark.read.parquet(str(tmp_path / "empty"))


@pytest.mark.parametrize("result", OPERATORS)
def test_operator_preserves_input_and_overwrites_only_result_columns(spark, result):
    documents_df = make_edge_case_df(spark, INTERNAL_COLUMNS)
    output_df = OPERATORS[result](
        documents_df.withColumn(result.upper(), F.lit("stale"))
    )
    n_columns = len(documents_df.columns)
    assert (
        output_df.columns[:n_columns] == documents_df.columns
        and result.upper() not in output_df.columns
    )
    rows = output_df.collect()
    assert Counter(row[:n_columns] for row in rows) == Counter(documents_df.collect())
    assert "stale" not in [row[result] for row in rows]


@pytest.mark.parametrize("result", OPERATORS)
def test_empty_input_returns_empty_result(empty, result):
    output_df = OPERATORS[result](empty)
    assert result in output_df.columns and output_df.collect() == []


@pytest.mark.parametrize("result", BUILT_IN_ONLY_OPERATORS)
def test_built_in_operator_plans_have_no_python_udfs_or_cross_joins(
    spark, monkeypatch, result
):
    plans, original_write = [], frames.write_observed

    def write_spy(df, path, **metrics):
        plans.append(get_physical_plan(df))
        return original_write(df, path, **metrics)

    monkeypatch.setattr(frames, "write_observed", write_spy)
    plans.append(get_physical_plan(OPERATORS[result](make_edge_case_df(spark, []))))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize(
    ("name", "rows"), list(zip(dict(corpus_pipeline.STAGES), [3, 11, 13, 13, 13]))
)
def test_stages_handle_edge_case_and_empty_tables(spark, data_root, empty, name, rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = str(data_root / "sf0.001")
    documents_df = make_edge_case_df(spark, [*INTERNAL_COLUMNS, *RESULT_COLUMNS])
    output_df = stage(spark, documents_df, data_dir)
    output_rows = output_df.collect()
    assert len(output_rows) == rows and stage(spark, empty, data_dir).collect() == []
    if stage is not corpus_pipeline.STAGES[-1][1]:
        assert output_df.dtypes == documents_df.dtypes
        assert {(row[0], *row[2:]) for row in output_rows} <= {
            (row[0], *row[2:]) for row in documents_df.collect()
        }
