"""Simulate executor loss by failing each ``mapInArrow`` task's first attempt after it has processed all batches."""

from __future__ import annotations

import random

import pytest
from pyspark import TaskContext

from tarn.llm import jobs
from tests.llm.corpora import make_documents_df, replace_random_words, generate_text


@pytest.mark.parametrize(
    "job", [jobs.near_duplicates, jobs.repeated_bytes, jobs.token_file_round_trip]
)
def test_task_retries_are_idempotent(spark, tmp_path, monkeypatch, job):
    rng = random.Random(26)
    original_texts = [generate_text(rng, 150) for _ in range(10)]
    documents_df = make_documents_df(
        spark,
        [
            replace_random_words(rng, text, n_edits)
            for text in original_texts
            for n_edits in (0, 0, 2)
        ],
    )
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    expected = sorted(job(spark, str(tmp_path)).collect())
    original_map_in_arrow = type(documents_df).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(documents_df), "mapInArrow", flaky_map_in_arrow)
    assert sorted(job(spark, str(tmp_path)).collect()) == expected
