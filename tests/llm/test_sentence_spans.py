from __future__ import annotations

import random
import re
from itertools import islice

from tarn.llm import jobs
from tarn.llm.sentence_spans import remove_repeated_sentences
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_text,
    rows_of,
    small_batches,
    read_texts,
)


def split_sentences(text):
    """Yield each sentence with its trailing whitespace."""
    sentence = ""
    for word, whitespace in re.findall(r"(\S+)(\s*)", text, re.ASCII):
        sentence += word + whitespace
        if "\n" in whitespace or re.search(r"""[.!?…。！？؟।]["'”’»)\]]*$""", word):
            yield sentence
            sentence = ""
    if sentence:
        yield sentence


def make_sentence(prefix, n_words):
    return " ".join(f"{prefix}w{i}" for i in range(n_words)) + "."


def find_spans_reference(lengths, n_sentences, min_words, enough_words):
    """Yield all long enough windows of ``n_sentences`` sentences, and the shortest valid span starting or ending at each sentence."""

    def is_long_enough(span):
        n_words = sum(lengths[slice(*span)])
        return n_words >= enough_words or (
            span[1] - span[0] >= n_sentences and n_words >= min_words
        )

    yield from filter(
        is_long_enough,
        (
            (start, start + n_sentences)
            for start in range(len(lengths) - n_sentences + 1)
        ),
    )
    for i in range(len(lengths)):
        yield from islice(
            filter(is_long_enough, ((i, last + 1) for last in range(i, len(lengths)))),
            1,
        )
        yield from islice(
            filter(is_long_enough, ((start, i + 1) for start in range(i, -1, -1))), 1
        )


def remove_duplicate_spans_reference(
    texts, n_sentences=3, min_words=20, enough_words=30
):
    seen = set()
    for text in texts:
        sentences, removed_indices = list(split_sentences(text or "")), set()
        sentence_words = [
            tuple(sentence.encode().lower().split()) for sentence in sentences
        ]
        for start, end in sorted(
            set(
                find_spans_reference(
                    list(map(len, sentence_words)), n_sentences, min_words, enough_words
                )
            )
        ):
            span = tuple(sentence_words[start:end])
            removed_indices.update(range(start, end) if span in seen else ())
            seen.add(span)
        deduplicated = "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed_indices
        )
        yield text and re.match(r"\s*", text, re.ASCII)[0] + deduplicated


def test_job_matches_sequential_reference(spark, data_root):
    texts = read_texts(data_root / "sf0.01")
    rows = sorted(jobs.repeated_sentences(spark, str(data_root / "sf0.01")).collect())
    assert (
        [row.text for row in rows]
        == list(remove_duplicate_spans_reference(texts))
        != texts
    )
    assert all(row.n_bytes - row.n_removed == len(row.text.encode()) for row in rows)


def test_heavily_duplicated_input_matches_sequential_reference(spark):
    rng = random.Random(14)
    sentence_pool = [
        "One two.",
        "ONE  two.",
        'He said "été!"',
        "No stop\n",
        "Go?",
        "a b c d e f g h i.",
        "x.y z",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            " " + " ".join(rng.choices(sentence_pool, k=rng.randint(1, 12)))
            for _ in range(200)
        ),
    ]
    with small_batches(spark):
        result_df = remove_repeated_sentences(
            make_documents_df(spark, texts), sentences=3, min_words=6, enough_words=10
        )
        assert collect_column(result_df, "deduplicated") == list(
            remove_duplicate_spans_reference(texts, 3, 6, 10)
        )


def test_keeps_first_occurrence_of_duplicate_passage(spark):
    rng = random.Random(15)
    passage = generate_text(rng, 56)
    prefix = generate_text(rng, 30)
    suffix = generate_text(rng, 30)
    long_text = generate_text(rng, 100_000)
    texts = [
        f"{long_text} {passage}",
        f"{prefix} {passage}\n{suffix}",
        "Yes. No. Maybe.",
        "Yes. No. Maybe.",
    ]
    expected = [texts[0], f"{prefix} {suffix}", *texts[2:]]
    assert (
        collect_column(
            remove_repeated_sentences(make_documents_df(spark, texts)), "deduplicated"
        )
        == expected
    )


def test_null_id_sorts_first_and_duplicate_rows_count_as_one_document(spark):
    text_a = generate_text(random.Random(16), 40)
    text_b = generate_text(random.Random(17), 40)
    result_df = remove_repeated_sentences(
        rows_of(spark, [(-9, text_a), (None, text_a), (4, text_b), (4, text_b)])
    )
    rows = result_df.orderBy("doc_id").select("doc_id", "deduplicated").collect()
    assert rows == [(None, text_a), (-9, ""), (4, text_b), (4, text_b)]


def test_later_exact_duplicate_becomes_empty(spark):
    rng = random.Random(18)
    lengths_per_doc = [[35, 10, 8], [50, 1], [40, 9, 1, 1, 1, 1], [2, 2, 60, 3]]
    lengths_per_doc += [
        rng.choices([1, 3, 8, 14, 35], k=rng.randint(1, 9)) for _ in range(100)
    ]
    texts = [
        " ".join(
            make_sentence(f"t{doc_index}s{i}", n_words)
            for i, n_words in enumerate(sentence_lengths)
        )
        for doc_index, sentence_lengths in enumerate(lengths_per_doc)
        if sum(sentence_lengths) >= 30
    ]
    result_df = remove_repeated_sentences(make_documents_df(spark, texts * 2))
    assert collect_column(result_df, "deduplicated") == texts + [""] * len(texts)


def test_duplicate_span_of_long_sentences_is_fully_removed_in_different_context(spark):
    passage = " ".join(
        make_sentence(prefix, n_words)
        for prefix, n_words in (("a", 35), ("b", 4), ("c", 35))
    )
    short_tail_passage = " ".join(
        make_sentence(prefix, n_words)
        for prefix, n_words in (("d", 35), ("e", 10), ("f", 8))
    )
    texts = [
        f"One. {passage} Two. {short_tail_passage} Three.",
        f"Four. {passage} Five. {short_tail_passage} Six.",
    ]
    result_df = remove_repeated_sentences(make_documents_df(spark, texts))
    assert collect_column(result_df, "deduplicated") == [texts[0], "Four. Five. Six."]
