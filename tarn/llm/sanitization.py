"""Hiding personal data, and the words that would give it away. Built-in functions only.

The protected entities are the identifiers in a text. Masking them is not enough if the words around them point to the
same person throughout the corpus. As in Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization" (JASIST 2016), a term ``t`` discloses the part ``PMI(c; t) / IC(c)`` of an entity ``c``, where

    IC(c) = -log p(c)        PMI(c; t) = log(p(c, t) / (p(c) p(t)))

``p(c)`` and ``p(t)`` are the shares of all documents that hold them, and ``p(c, t)`` the share that hold both, however
far apart. A term that discloses too much is generalised to its first letters, or removed if even those do.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest
from tarn.llm.expressions import (
    let,
    find_all_matches,
    prefix_scan,
    text_or_empty,
    with_columns_computed_once,
)
from tarn.llm.frames import MaterializedFrame, keeps_columns
from tarn.llm.identifiers import (
    sort_by_start,
    has_identifier,
    identifier_spans,
    normalize_identifier,
    find_match_spans,
)
from tarn.operators.keyed import join_lookup

REDACTION_MARKER = "[REDACTED]"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_TERM_CHARACTER}+"
_STEM_LENGTH = 3
_REPLACEMENT_SPANS_TYPE = (
    "array<struct<start: int, end: int, kind: string, replacement: string>>"
)


@keeps_columns
def sanitize(
    documents: DataFrame,
    *,
    max_disclosure: float = 0.9,
    context_chars: int = 100,
    min_contexts: int = 2,
) -> DataFrame:
    """Add ``spans``, all that is hidden in the text, and ``sanitized``, the text with their replacements.

    A span has ``start`` and ``end`` (code points, the end exclusive), a ``kind`` and a ``replacement``. The kind is
    email, ip, card or phone for an identifier, and ``term`` for a word, in any case, that stands anywhere in a document
    with an identifier and discloses more than ``max_disclosure`` of it. Such a word is hidden wherever it occurs in
    that document. Word and identifier must meet in ``min_contexts`` different texts, or within ``context_chars`` of
    each other in as many different surroundings, so neither one chance meeting nor exact copies of its text count as
    evidence. Spans are ordered by start, and then by kind as listed.

    A document without identifiers is never changed; a null or empty text has no spans and stays as it is. Texts of any
    length are searched whole. Ids play no part, so they may be null or repeated, and each row counts as a document.
    """
    if not 0 <= max_disclosure <= 1 or context_chars < 0 or min_contexts < 1:
        raise InvalidRequest(
            "max_disclosure must be from 0 to 1, context_chars at least 0 and min_contexts at least 1"
        )
    is_exposed = has_identifier(text_or_empty())
    found = {
        "row_no": F.monotonically_increasing_id(),
        "identifiers": identifier_spans(F.col("text")),
    }
    exposed = MaterializedFrame(
        documents.filter(is_exposed).withColumns(
            {**found, "text_hash": F.xxhash64("text")}
        )
    ).rows
    mentions = MaterializedFrame(_extract_mentions(exposed, context_chars))
    recurring = MaterializedFrame(_recurring_mentions(mentions.rows, min_contexts))
    mentions.release()
    contents = MaterializedFrame(_document_terms(exposed, recurring.rows))
    disclosures = _disclosure_scores(
        documents, recurring.rows, contents.rows, min_contexts
    )
    revealing = MaterializedFrame(
        disclosures.filter(F.col("disclosure") > max_disclosure).select(
            "holders", "term"
        )
    )
    term_spans = MaterializedFrame(
        _term_spans(exposed, _terms_to_redact(contents.rows, revealing.rows))
    ).rows
    for table in (recurring, contents, revealing):
        table.release()

    no_spans = F.array().cast(_REPLACEMENT_SPANS_TYPE)
    masks = F.transform(
        "identifiers",
        lambda span: _with_replacement(
            span, F.format_string("[%s]", F.upper(span["kind"]))
        ),
    )
    spans = sort_by_start(F.concat(masks, F.coalesce("term_spans", no_spans)))
    changed = with_columns_computed_once(
        exposed.join(term_spans, "row_no", "left"), spans=spans
    )
    sanitized = _replace_spans(
        F.col("text"), F.col("spans"), lambda span, length: span["replacement"]
    )
    unchanged = documents.filter(~is_exposed).withColumns(
        {"spans": no_spans, "sanitized": F.col("text")}
    )
    return unchanged.unionByName(
        changed.select(*documents.columns, "spans", sanitized.alias("sanitized"))
    )


def _extract_mentions(exposed: DataFrame, context_chars: int) -> DataFrame:
    """One row per identifier in a text: its ``entity``, a hash of its ``context``, and the ``terms`` there."""

    def mention(characters: Column, span: Column) -> Column:
        # One character more on each side shows whether the outermost words are whole. Those that touch it are not.
        reach = _utf32_substring(
            characters, span["start"], span["end"] + 2 * context_chars + 2
        )
        context = F.regexp_replace(
            reach, rf"\A{_TERM}|(?<!{_TERM_CHARACTER}){_TERM}+\z", ""
        )
        return F.struct(
            normalize_identifier(span).alias("entity"),
            F.xxhash64(context).alias("context"),
            _extract_terms(context).alias("terms"),
        )

    margin = F.lit(" " * (context_chars + 1))
    padded = _encode_utf32(F.concat(margin, F.col("text"), margin))
    found = let(
        padded,
        lambda characters: F.transform(
            "identifiers", lambda span: mention(characters, span)
        ),
    )
    return exposed.select("row_no", "text_hash", F.inline(found))


def _recurring_mentions(mentions: DataFrame, min_contexts: int) -> DataFrame:
    """The mentions of recurring entities, with the number of their documents and a hash of that set, ``holders``.

    A term discloses the same of all entities that have the same documents, so they are scored as one. Otherwise a
    listing that recurs would pair each of its addresses with each of its words.
    """
    entities = mentions.groupBy("entity").agg(
        F.count_distinct("row_no").alias("with_entity"),
        F.expr("bit_xor(DISTINCT xxhash64(row_no))").alias("holders"),
        F.greatest(F.count_distinct("text_hash"), F.count_distinct("context")).alias(
            "support"
        ),
    )
    # Most entities stand in too few texts and surroundings for any term to keep meeting them, and are never paired.
    return join_lookup(
        mentions,
        entities.filter(F.col("support") >= min_contexts).drop("support"),
        ["entity"],
    )


def _document_terms(exposed: DataFrame, recurring: DataFrame) -> DataFrame:
    """One row per document that has recurring ``entities``, with the ``terms`` of its whole text."""
    held = recurring.groupBy("row_no").agg(
        F.collect_set(F.struct("holders", "with_entity")).alias("entities")
    )
    return exposed.join(held, "row_no").select(
        "row_no", "text_hash", "entities", _extract_terms(F.col("text")).alias("terms")
    )


def _disclosure_scores(
    documents: DataFrame, recurring: DataFrame, contents: DataFrame, min_contexts: int
) -> DataFrame:
    """``(holders, term, disclosure)`` for the terms and generalised terms that keep meeting an entity."""
    total = documents.count()
    all_terms = documents.select(
        F.explode(let(_extract_terms(text_or_empty()), _with_stems)).alias("term")
    )
    with_term = all_terms.groupBy("term").agg(F.count("*").alias("with_term"))

    near = (
        recurring.select(
            "entity",
            "holders",
            "context",
            F.explode(_with_stems(F.col("terms"))).alias("term"),
        )
        .groupBy("entity", "holders", "term")
        .agg(F.count_distinct("context").alias("contexts"))
        .groupBy("holders", "term")
        .agg(F.max("contexts").alias("contexts"))
    )
    pairs = (
        contents.select(
            "text_hash",
            "entities",
            F.explode(_with_stems(F.col("terms"))).alias("term"),
        )
        .select("text_hash", "term", F.inline("entities"))
        .groupBy("holders", "with_entity", "term")
        .agg(
            F.count("*").alias("together"), F.count_distinct("text_hash").alias("texts")
        )
        .join(near, ["holders", "term"], "left")
        .filter(F.greatest("texts", "contexts") >= min_contexts)
    )
    content = F.log(total / F.col("with_entity"))
    disclosure = F.try_divide(
        content + F.log(F.col("together") / F.col("with_term")), content
    )
    return join_lookup(pairs, with_term, ["term"]).select(
        "holders", "term", disclosure.alias("disclosure")
    )


def _terms_to_redact(contents: DataFrame, revealing: DataFrame) -> DataFrame:
    """``(row_no, term, replacement)`` for each term that reveals an entity of the same text."""
    terms = contents.select("row_no", "entities", F.explode("terms").alias("term"))
    pairs = terms.select(
        "row_no", "term", F.explode("entities.holders").alias("holders")
    )
    risky = join_lookup(pairs, revealing, ["holders", "term"], "semi").withColumn(
        "stem", _stem(F.col("term"))
    )
    stems = revealing.selectExpr("holders", "term AS stem", "true AS stem_reveals")
    is_removed = F.bool_or(F.col("stem_reveals").isNotNull()) | (
        F.length("term") <= _STEM_LENGTH
    )
    replacement = F.when(is_removed, REDACTION_MARKER).otherwise(_stem(F.col("term")))
    judged = join_lookup(risky, stems, ["holders", "stem"], "left")
    return judged.groupBy("row_no", "term").agg(replacement.alias("replacement"))


def _term_spans(exposed: DataFrame, hidden: DataFrame) -> DataFrame:
    """``(row_no, term_spans)``: every occurrence of a hidden term outside the identifiers of its text."""
    blanked = _replace_spans(
        F.col("text"),
        F.col("identifiers"),
        lambda span, length: F.repeat(F.lit(" "), length),
    )
    words = F.explode(let(blanked, lambda text: find_match_spans(text, _TERM, "term")))
    occurrences = exposed.join(hidden, "row_no", "semi").select(
        "row_no", words.alias("word")
    )
    matched = occurrences.withColumn("term", F.lower("word.value")).join(
        hidden, ["row_no", "term"]
    )
    spans = F.collect_list(_with_replacement(F.col("word"), F.col("replacement")))
    return matched.groupBy("row_no").agg(spans.alias("term_spans"))


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(find_all_matches(F.lower(text), _TERM))


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*"))


def _with_stems(terms: Column) -> Column:
    return F.concat(terms, F.array_distinct(F.transform(terms, _stem)))


def _with_replacement(span: Column, replacement: Column) -> Column:
    return F.struct(
        *(span[name].alias(name) for name in ("start", "end", "kind")),
        replacement.alias("replacement"),
    )


def _replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """``text`` with sorted spans replaced. ``replacement`` gets a span and the length that no earlier one covers."""

    def joined(characters: Column, covered: Column) -> Column:
        def piece(span: Column, place: Column) -> Column:
            before = F.coalesce(F.get(covered, place - 1), F.lit(0))
            length = span["end"] - F.greatest(span["start"], before)
            gap = _utf32_substring(characters, before, span["start"])
            return F.when(length > 0, F.concat(gap, replacement(span, length)))

        rest = F.substr(
            text, F.coalesce(F.try_element_at(covered, F.lit(-1)), F.lit(0)) + 1
        )
        return F.concat_ws("", F.transform(spans, piece), rest)

    ends = prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)
    return let(
        _encode_utf32(text),
        lambda characters: let(ends, lambda covered: joined(characters, covered)),
    )


def _encode_utf32(text: Column) -> Column:
    """Four bytes per code point. Cutting a piece from UTF-8 would read the text from its start each time."""
    return F.encode(text, "UTF-32")


def _utf32_substring(characters: Column, start: Column, end: Column) -> Column:
    # The decoder drops one leading byte order mark, so it is given one that is not part of the text.
    piece = F.substring(characters, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), piece), "UTF-32")
