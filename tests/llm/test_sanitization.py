"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

from tarn.llm import jobs
from tarn.llm.sanitization import sanitize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents_df,
    generate_text,
    read_texts,
)

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(char) for char in value if char.isdigit()]
    luhn_sum = sum(
        sum(divmod(digit * (i % 2 + 1), 10)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def identifiers(spans):
    return [(span.kind, span.start, span.end) for span in spans if span.kind != "term"]


def test_job_matches_reference_pii_spans(spark, data_root):
    rows = sorted(jobs.personal_data(spark, str(data_root / "sf0.01")).collect())
    for row, text in zip(rows, read_texts(data_root / "sf0.01"), strict=True):
        spans = plain_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == serialized_spans
    assert all(sum(row[f"n_{kind}"] for row in rows) for kind in PII_PATTERNS)


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(2)
    parts = [
        "a@b.c",
        "_x@y.z",
        "1.2.3.4",
        "256.",
        "0001.",
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
    ]
    parts += ["+", "@", ".", "-", " ", "7", "é", "😀", "\ufeff", "\n", "x", "18"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)),
    ]
    detected_spans = collect_column(sanitize(make_documents_df(spark, texts)), "spans")
    assert list(map(identifiers, detected_spans)) == list(map(plain_spans, texts))


def test_masks_overlapping_spans_and_preserves_other_text(spark):
    texts = [
        "😀 to 1.2.3.4@mail.test,\ufeff 10.0.0.1\ufeff and +4111 1111 1111 1111.",
        "+1 555 010 0199",
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        "😀 to [EMAIL],\ufeff [IP]\ufeff and +[CARD].",
        "[PHONE]",
        *EDGE_CASE_TEXTS,
    ]
    assert (
        collect_column(sanitize(make_documents_df(spark, texts)), "sanitized")
        == expected
    )


def test_long_runs_and_many_matches_take_linear_time(spark):
    long_runs = [
        "1" * 300_000,
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "+1" + " " * 300_000,
    ]
    emails_text = "é ".join(f"user{i}@mail.test " for i in range(5_000))
    detected_spans = collect_column(
        sanitize(make_documents_df(spark, [*long_runs, emails_text])), "spans"
    )
    assert [len(spans) for spans in detected_spans[:5]] == [
        0,
        0,
        0,
        1,
        0,
    ] and identifiers(detected_spans[5]) == plain_spans(emails_text)


def test_quasi_identifiers_are_generalized_or_redacted(spark):
    rng = random.Random(3)
    background_texts = [
        f"the office of the marsh {generate_text(rng, 10)}" for _ in range(200)
    ]
    pii_texts = [
        f"note {i}: Quixby Marlowe, the office, ask@mail.test {generate_text(rng, 40)} QUIXBY"
        for i in range(4)
    ]
    duplicate_texts = ["Zephyrine wrote from once@mail.test"] * 5
    sanitized = collect_column(
        sanitize(
            make_documents_df(
                spark, [*pii_texts, *duplicate_texts, *background_texts, "a note"]
            )
        ),
        "sanitized",
    )
    for i, text in enumerate(sanitized[:4]):
        assert text.startswith(f"[REDACTED] {i}: [REDACTED] mar*, the office, [EMAIL] ")
        assert text.endswith(". [REDACTED]")
    assert sanitized[4:] == ["Zephyrine wrote from [EMAIL]"] * 5 + [
        *background_texts,
        "a note",
    ]


def test_max_disclosure_is_fraction_of_entity_information_content(spark):
    # The term is in 6 of 96 documents and the entity in 3 of those, so the disclosure is log 16 / log 32 = 0.8.
    texts = (
        [f"{prefix} harbour 10.0.0.1" for prefix in "abc"]
        + ["harbour"] * 3
        + ["harvest"] * 90
    )
    for threshold, expected in ((0.79, "a har* [IP]"), (0.81, "a harbour [IP]")):
        assert (
            collect_column(
                sanitize(make_documents_df(spark, texts), max_disclosure=threshold),
                "sanitized",
            )[0]
            == expected
        )


def test_quasi_identifier_is_redacted_regardless_of_distance_from_entity(spark):
    filler = "the office is open " * 20
    texts = [f"{i} Quixby {filler}ask@mail.test" for i in range(3)] + [filler] * 60
    sanitized = collect_column(sanitize(make_documents_df(spark, texts)), "sanitized")
    assert (
        sanitized == [f"{i} [REDACTED] {filler}[EMAIL]" for i in range(3)] + texts[3:]
    )


def test_contact_block_shared_by_distinct_documents_triggers_redaction(spark):
    filler = "the office is open " * 20
    texts = [f"{i} {filler}Quixby ask@mail.test {filler}" for i in range(3)] + [
        filler
    ] * 60
    sanitized = collect_column(sanitize(make_documents_df(spark, texts)), "sanitized")
    assert (
        sanitized
        == [f"{i} {filler}[REDACTED] [EMAIL] {filler}" for i in range(3)] + texts[3:]
    )


def test_long_email_list_is_scored_separately_from_entity_with_different_document_set(
    spark,
):
    emails_text = " ".join(f"user{i}@mail.test" for i in range(3_000))
    texts = [
        f"Quixby {emails_text}",
        f"Quixby Zephyrine 10.0.0.1 {emails_text}",
        "Zephyrine 10.0.0.1",
    ] + ["office"] * 60
    masks = " ".join(["[EMAIL]"] * 3_000)
    expected = [
        f"[REDACTED] {masks}",
        f"[REDACTED] [REDACTED] [IP] {masks}",
        "[REDACTED] [IP]",
        *texts[3:],
    ]
    assert (
        collect_column(sanitize(make_documents_df(spark, texts)), "sanitized")
        == expected
    )


def test_distinct_contexts_within_one_document_trigger_redaction(spark):
    filler = "the office is open " * 20
    texts = [f"Quixby ask@mail.test {filler}Zephyrine {filler}ask@mail.test Quixby"] + [
        filler
    ] * 60
    sanitized = collect_column(sanitize(make_documents_df(spark, texts)), "sanitized")
    assert sanitized == [
        f"[REDACTED] [EMAIL] {filler}Zephyrine {filler}[EMAIL] [REDACTED]",
        *texts[1:],
    ]
