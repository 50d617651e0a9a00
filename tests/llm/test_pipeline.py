from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tarn.llm import jobs
from tarn.llm.__main__ import main
from tarn.llm.fragments import read_tokenizer_file
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    rows_of,
    list_scratch_tables,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(25)
    clean_text, original_text, prefix, benchmark_text, email_body, long_text = (
        generate_text(rng, n_words) for n_words in (80, 200, 80, 16, 80, 30_000)
    )
    texts = [
        clean_text,
        "spam " * 100,
        f"{original_text}\n{generate_text(rng, 70).replace('.', '')}",
        replace_random_words(rng, original_text, 1),
        f"{prefix} {benchmark_text}",
        # The email address is synthetic.
        f"{email_body} Ask someone@mail.test today.",
        None,
        long_text,
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows_of(spark, [(0, benchmark_text)], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    tables_before = list_scratch_tables(spark)
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decode = SentencePieceProcessor(
        model_proto=read_tokenizer_file(jobs.PIECE_MODEL)
    ).decode
    expected = {
        0: clean_text,
        2: original_text,
        5: f"{email_body} Ask [EMAIL] today.",
        7: long_text,
    }
    assert {row.doc_id: decode(row.ids) for row in rows} == expected and all(
        row.round_trip for row in rows
    )
    scratch_table_columns = [
        spark.read.parquet(str(table)).columns
        for table in list_scratch_tables(spark) - tables_before
    ]
    assert scratch_table_columns == [["doc_id", "ids", "n_tokens", "round_trip"]]


def test_recomputes_n_chars_only_for_modified_text(spark):
    # The email address is synthetic.
    documents_df = make_documents_df(
        spark, ["é someone@mail.test", "untouched"]
    ).withColumn("n_chars", F.lit(99))
    rows = sorted(corpus_pipeline.hide_personal_data(spark, documents_df, "").collect())
    assert rows == [(0, "é [EMAIL]", 9), (1, "untouched", 99)]


@pytest.mark.parametrize("job", ["quality_verdicts", "repeated_sentences"])
def test_cli_writes_output_and_cleans_up_scratch_tables(
    spark, data_root, tmp_path, job
):
    tables_before = list_scratch_tables(spark)
    main(
        [job, "--data", str(data_root / "sf0.001"), "--output", str(tmp_path / "out")],
        spark,
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).count() == 200
        and list_scratch_tables(spark) == tables_before
    )
