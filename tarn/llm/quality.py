"""Line-level cleaning followed by document-level quality checks. Uses only built-in functions and needs no shuffle.

The line rules follow those of Raffel et al., "Exploring the Limits of Transfer Learning with a Unified Text-to-Text
Transformer" (JMLR 2020), and Penedo et al., "The RefinedWeb Dataset for Falcon LLM" (2023).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.llm.expressions import (
    let,
    find_all_matches,
    text_or_empty,
    with_columns_computed_once,
)
from tarn.llm.frames import keeps_columns

# Web page link and button labels, matched only when they make up the entire line.
NAVIGATION_LABELS = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "subscribe",
)
# Phrases found in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "general public license",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "spdx-license-identifier",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

# Java regexes treat only ASCII whitespace characters as whitespace.
_WORD = r"\S++"
_SYMBOL = "[#*$%&|<>]"
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？؟।]"""
_NOISE = rf"[!?]{{2,}}+|{_SYMBOL}++"
_MENU_SEPARATOR = r"\s[|>»›•·](?=\s|$)"
_MENU_ENTRY_WORDS = 3
_REPEAT_WINDOW = 5
_START_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and phrase lists for :func:`apply_quality_rules`."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_lost_percent: int = 40
    max_noisy_percent: int = 50
    max_boilerplate_words: int = 30
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES


@keeps_columns
def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Remove lines that fail a rule, and flag documents that lose too many words or fail the base check.

    Words are split on ASCII whitespace and lines on line feeds. Each line is assigned the first rule it fails:

    - ``navigation``: the line is a delimited menu of short entries, or contains only a navigation label.
    - ``boilerplate``: the line contains a boilerplate phrase and has at most ``max_boilerplate_words`` words.
    - ``punctuation``: the line has no sentence-ending punctuation, or the number of runs of symbols or of ``!`` and
      ``?`` exceeds ``max_noisy_percent`` of its word count.

    Adds ``cleaned`` (the text without failing lines), ``removed_lines`` (their zero-based ``line_no``, ``rule`` and
    ``words``) and ``n_lost_words``, plus these metrics on the original text: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a duplicate 5-gram). ``base_failed`` is true if there are fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them are repeated. ``kept`` is true unless the base check fails or more than
    ``max_lost_percent`` of the words are removed. A document exactly at a threshold is kept.

    Blank lines are preserved, so text with no failing lines is returned unchanged. Null or empty text is also
    unchanged, has all counts set to 0 and fails the base check. Texts are never truncated. Each row is evaluated only
    on its own text, so null ids and duplicate rows are allowed.
    """
    text = text_or_empty()
    lines = F.col("lines")
    words = F.flatten("lines.found")

    def evaluate_line(line: Column, line_no: Column) -> Column:
        def build_line_struct(line_words: Column) -> Column:
            word_count = F.size(line_words)
            fields = {
                "line_no": line_no,
                "rule": _failed_rule(line, word_count, rules),
                "words": word_count,
                "line": line,
            }
            return F.struct(
                *(value.alias(name) for name, value in fields.items()),
                line_words.alias("found"),
            )

        return let(find_all_matches(line, _WORD), build_line_struct)

    parsed_df = with_columns_computed_once(
        documents, lines=F.transform(F.split(text, "\n"), evaluate_line)
    )
    non_blank_lines = F.filter(lines, lambda line: line["words"] > 0)["line"]
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
    passed_lines = F.filter(lines, lambda line: line["rule"].isNull())
    metrics_df = with_columns_computed_once(
        parsed_df,
        n_words=_array_sum(lines["words"]).cast("bigint"),
        word_chars=F.length(F.concat_ws("", words)).cast("bigint"),
        n_symbols=F.regexp_count(text, F.lit(_SYMBOL)).cast("bigint"),
        n_dup_lines=(
            F.size(non_blank_lines) - F.size(F.array_distinct(non_blank_lines))
        ).cast("bigint"),
        n_repeat_words=let(words, _count_repeated_words).cast("bigint"),
        n_lost_words=_array_sum(failed_lines["words"]).cast("bigint"),
        removed_lines=F.transform(
            failed_lines, lambda line: line.dropFields("line", "found")
        ),
        cleaned=F.when(
            F.col("text").isNotNull(), F.array_join(passed_lines["line"], "\n")
        ),
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passes_checks = ~base_failed & (
        100 * F.col("n_lost_words") <= rules.max_lost_percent * n_words
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": passes_checks}
    ).drop("words", "lines")


def _failed_rule(line: Column, words: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that ``line`` fails, or null. ``words`` is the line's word count."""

    def is_menu(n_separators: Column) -> Column:
        return (n_separators >= 2) & (
            words - n_separators <= _MENU_ENTRY_WORDS * (n_separators + 1)
        )

    is_nav_label = line.rlike(
        rf"(?iu)^[\s\p{{P}}\p{{S}}]*+{_alternation_pattern(rules.navigation_labels)}[\s\p{{P}}\p{{S}}]*+$"
    )
    has_boilerplate = line.rlike(
        rf"(?iu)\b{_alternation_pattern(rules.boilerplate_phrases)}\b"
    )
    is_noisy = F.regexp_count(line, F.lit(_NOISE)) * 100.0 > words * float(
        rules.max_noisy_percent
    )
    return (
        F.when(words == 0, F.lit(None).cast("string"))
        .when(
            let(F.regexp_count(line, F.lit(_MENU_SEPARATOR)), is_menu) | is_nav_label,
            "navigation",
        )
        .when((words <= rules.max_boilerplate_words) & has_boilerplate, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Each n-gram's hash and start index are packed into one integer, with the hash in the high bits. Sorting these keys
    finds the few n-grams that share a hash, and only those candidates are compared by text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            F.get(words, start),
            *(F.get(words, start + offset) for offset in range(1, _REPEAT_WINDOW)),
        ]

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW)
            ),
        )
        return _array_sum(gaps)

    all_starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    packed_keys = F.transform(
        all_starts,
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), _START_BITS).bitwiseOR(
            start
        ),
    )
    candidates = _find_duplicates(
        packed_keys, lambda key: F.shiftright(key, _START_BITS)
    )
    duplicates = _find_duplicates(
        F.transform(candidates, decode_key), lambda ngram: ngram["window"]
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW,
        let(F.sort_array(duplicates["start"]), count_covered_words),
    ).otherwise(0)


def _find_duplicates(entries: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return all entries whose ``key_fn`` value is not unique. Entries with equal keys must be adjacent when sorted."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key_fn(entry).isin(
                key_fn(F.get(sorted_entries, i - 1)),
                key_fn(F.get(sorted_entries, i + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x)


def _alternation_pattern(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"
