from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import pytest
import regex
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest
from tarn.llm import jobs, languages
from tarn.llm.languages import identify_languages, train_language_model
from tarn.sources.tables import create_dataframe, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_text,
    rows_of,
    list_scratch_tables,
    small_batches,
)

TRAINING_SAMPLES = [
    ("en", "The weather is nothing without the thinking of those who watch it."),
    ("de", "Die Richtung der Zeitung ist schön, und die Übung nicht leicht."),
    ("ru", "Это простой текст, и он написан здесь."),
    (None, "the the the"),
    ("xx", None),
]


def make_labelled_df(spark, rows):
    return create_dataframe(
        spark,
        [{"lang": lang, "text": text} for lang, text in rows],
        "lang string, text string",
    )


def split_words(text):
    return regex.findall(
        r"[\p{L}\p{M}]+", "".join(char.lower()[0] for char in text or "")
    )


def extract_features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[start : start + order] for start in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def plain_scores(text):
    """Compute reference scores: each language's geometric mean frequency, normalized to sum to 1."""
    orders = (0, 5, 4, 3, 2, 1)
    log_freqs = defaultdict(dict)
    for lang, sample in TRAINING_SAMPLES[:3]:
        for order in orders:
            counts = Counter(
                feature
                for word in split_words(sample)
                for feature in extract_features(word, order)
            )
            for feature, count in counts.items():
                log_freqs[order].setdefault(feature, {})[lang] = math.log10(
                    count / counts.total()
                )
    unseen_scores = {
        order: min(min(by_lang.values()) for by_lang in log_freqs[order].values()) - 1
        for order in orders
    }

    def score_word(word, lang):
        for order in orders:
            if matches := [
                log_freqs[order][feature]
                for feature in extract_features(word, order)
                if feature in log_freqs[order]
            ]:
                return fmean(
                    by_lang.get(lang, unseen_scores[order]) for by_lang in matches
                )
        return 0

    means = {
        lang: 10 ** fmean(score_word(word, lang) for word in split_words(text))
        for lang in ("de", "en", "ru")
    }
    return {lang: mean / sum(means.values()) for lang, mean in means.items()}


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    documents_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    rows = sorted(jobs.predicted_languages(spark, str(data_root / "sf0.01")).collect())
    ground_truth = documents_df.collect()
    assert [row.held_out for row in rows] == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in range(len(rows))
    ]
    assert (
        fmean(
            rows[row.doc_id].lang_pred == row.lang
            for row in ground_truth
            if rows[row.doc_id].held_out
        )
        > 0.95
    )
    assert all(0 <= row.score <= 1 for row in rows)

    masked_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'zz', lang)")
    documents_df.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(jobs.predicted_languages(spark, str(tmp_path)).collect()) == rows


def test_scoring_backs_off_from_words_to_shorter_ngrams(spark):
    texts = [
        "THE",
        "thing",
        "Schönung",
        "тексты",
        "die—the «ist»",
        "q ü",
        "漢字",
        EDGE_CASE_TEXTS[5],
    ]
    texts.append(generate_text(random.Random(22), 50))
    with small_batches(spark):
        model_df = train_language_model(make_labelled_df(spark, TRAINING_SAMPLES))
        rows = sorted(
            identify_languages(make_documents_df(spark, texts), model_df).collect()
        )
    assert [row.lang_pred for row in rows[:7]] == [
        "en",
        "en",
        "de",
        "ru",
        "de",
        "de",
        "de",
    ]
    for row, scores in zip(rows, map(plain_scores, texts)):
        assert (row.lang_pred, row.score) == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values()), 1e-5),
        )


def test_language_is_undetermined_without_letters_or_with_empty_model(spark):
    documents_df = make_documents_df(
        spark, [None, "", " 12 — 😀 \u0301", "the " * 300_000, "thinking" * 50_000]
    )
    predictions_df = identify_languages(
        documents_df, train_language_model(make_labelled_df(spark, TRAINING_SAMPLES))
    )
    assert collect_column(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "en",
        "en",
    ]
    untrained_predictions_df = identify_languages(
        documents_df, train_language_model(make_labelled_df(spark, []))
    )
    assert {row[2:] for row in untrained_predictions_df.collect()} == {("und", 0)}


def test_max_rows_keeps_most_frequent_features(spark):
    samples = [
        ("aa", generate_text(random.Random(23), 3000) + " often" * 500),
        ("bb", "rare"),
    ]
    model_rows = train_language_model(
        make_labelled_df(spark, samples), max_rows=1200
    ).collect()
    word_log_freqs = {
        row.feature: row.log_frequency for row in model_rows if row.order == 0
    }
    assert (
        len(model_rows) <= 1200
        and word_log_freqs["rare"] == 0
        and word_log_freqs["often"] == pytest.approx(math.log10(1 / 7))
    )


def test_model_includes_all_features_regardless_of_frequency_or_length(spark):
    text = f"{generate_text(random.Random(25), 2000)} {'long' * 30}"
    model_rows = train_language_model(make_labelled_df(spark, [("aa", text)])).collect()
    expected = {
        (order, feature)
        for order in range(6)
        for word in split_words(text)
        for feature in extract_features(word, order)
    }
    assert sorted((row.order, row.feature) for row in model_rows) == sorted(expected)


def test_join_and_broadcast_lookups_produce_identical_scores(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(text for _, text in TRAINING_SAMPLES),
        "the thing die die Schönung q тексты",
        "the " * 3000,
    ]
    documents_df = rows_of(
        spark, [*enumerate(texts), *[(None, "die thing thing")] * 3, (1, "Übung")]
    )
    model_df = train_language_model(make_labelled_df(spark, TRAINING_SAMPLES))
    broadcast_limits = 0, 300, 10**6
    results = [
        Counter(
            identify_languages(documents_df, model_df, broadcast_bytes=limit).collect()
        )
        for limit in broadcast_limits
    ]
    assert (
        results[0] == results[1] == results[2]
        and results[0].total() == documents_df.count()
    )
    for row in (row for row in results[0] if row.lang_pred != "und"):
        scores = plain_scores(row.text)
        assert (row.lang_pred, row.score) == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values()), 1e-5),
        )


def test_only_model_and_predictions_remain_in_scratch_dir(spark):
    training_df = make_labelled_df(spark, TRAINING_SAMPLES)
    documents_df = make_documents_df(spark, ["thing"])
    tables_before = list_scratch_tables(spark)
    identify_languages(documents_df, train_language_model(training_df))
    assert len(list_scratch_tables(spark) - tables_before) == 2


def test_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 2)
    with pytest.raises(InvalidRequest, match="at most 2 languages"):
        train_language_model(make_labelled_df(spark, TRAINING_SAMPLES))
