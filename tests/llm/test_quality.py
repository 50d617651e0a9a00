from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tarn.llm import jobs
from tarn.llm.quality import QualityRules, apply_quality_rules
from tarn.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_text,
    read_texts,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def plain_measures(text):
    text = text or ""
    words = re.findall(r"\S+", text, re.ASCII)
    lines = [line for line in text.split("\n") if re.search(r"\S", line, re.ASCII)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_job_matches_reference_metrics_and_agrees_with_labels(spark, data_root):
    data_dir = data_root / "sf0.01"
    rows = sorted(jobs.quality_verdicts(spark, str(data_dir)).collect())
    assert [row[1:7] for row in rows] == list(map(plain_measures, read_texts(data_dir)))
    labels = read_table(spark, str(data_dir), "labels").collect()
    confusion_matrix = Counter(
        (label.quality, rows[label.doc_id].kept) for label in labels
    )
    assert (
        confusion_matrix[1, False] < 0.03 * confusion_matrix[1, True]
        and confusion_matrix[0, True] < 0.5 * confusion_matrix[0, False]
    )


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    rng = random.Random(19)
    parts = ["a ", "b ", "é\t", "\n", "\r\n", "a b\n", "<#> ", "\u00a0", "\x0c"]
    random_texts = (
        "".join(rng.choices(parts, k=rng.randint(0, 70))) for _ in range(400)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        generate_text(rng, 40_000) * 2,
        "Same line.\n" * 30_000,
        *random_texts,
    ]
    rows = sorted(
        apply_quality_rules(make_documents_df(spark, texts))
        .select("doc_id", *METRIC_COLUMNS, "kept")
        .collect()
    )
    assert [row[1:7] for row in rows] == list(map(plain_measures, texts))
    assert not any(row.kept and row.base_failed for row in rows)


def test_ngram_hash_collisions_are_not_counted_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *cols: -F.length(cols[0]).cast("bigint"))
    rng = random.Random(22)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "ba"], k=rng.randint(4, 90)))
        for _ in range(100)
    ]
    repeat_counts = collect_column(
        apply_quality_rules(make_documents_df(spark, texts)), "n_repeat_words"
    )
    assert repeat_counts == [plain_measures(text)[4] for text in texts]


def test_removes_failing_lines_and_reports_violated_rules(spark):
    body = generate_text(random.Random(20), 120)
    lines = [
        "Home | News | About us",
        body,
        "",
        "» Read more",
        "BUY!! NOW!! CHEAP!!",
        "a heading without an end",
    ]
    lines += [
        "Is 3 > 2 & 2 > 1? It is, as everyone who has counted knows.",
        "© 2020. All Rights Reserved.",
        "好。",
    ]
    lines += [f"{body} Their privacy policy was discussed at length, and"]
    row = apply_quality_rules(
        make_documents_df(spark, ["\n".join(lines)]),
        QualityRules(max_repeat_percent=100),
    ).first()
    expected_violations = {
        0: "navigation",
        3: "navigation",
        4: "punctuation",
        5: "punctuation",
        7: "boilerplate",
    }
    assert {
        line.line_no: line.rule for line in row.removed_lines
    } == expected_violations
    assert row.cleaned.split("\n") == [
        line for line_no, line in enumerate(lines) if line_no not in expected_violations
    ]
    assert row.kept and row.n_lost_words == 22


def test_rejects_document_above_but_not_at_removed_word_threshold(spark):
    rng = random.Random(21)
    texts = [
        f"{generate_text(rng, 60)}\n{generate_text(rng, n_removed).replace('.', '')}"
        for n_removed in (40, 41)
    ] + [None, ""]
    result_df = apply_quality_rules(make_documents_df(spark, texts))
    assert collect_column(result_df, "kept") == [True, False, False, False]
    assert collect_column(result_df, "cleaned") == [
        text and text.partition("\n")[0] for text in texts
    ]
