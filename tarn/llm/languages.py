"""Language identification that scores whole words first and backs off to progressively shorter character n-grams.

Implements Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (VarDial 2016).
A word is a lowercased run of letters and combining marks. It is padded with a space on each side for n-gram extraction.

The model grows with the corpus, so it stays a DataFrame. Its most frequent words, which make up most of any text, are
broadcast, and each remaining distinct word is scored once using joins. Both paths sum *gains*: a feature's log
frequency minus that of an unseen feature. Gains are scaled to integers so that sums do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarn.errors import InvalidRequest
from tarn.llm.arrays import (
    TextBuffer,
    TokenizedTexts,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
    as_contiguous_array,
)
from tarn.llm.expressions import collection_literal, with_columns_computed_once
from tarn.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    MaterializedFrame,
    join_on_row_key,
    keeps_columns,
    map_batches,
    materialize_with_cleanup,
    with_row_key,
)
from tarn.operators.keyed import join_lookup

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

_WORD_BYTE = rb"[a-z\x80-\xFF]"
_WORD_FEATURE_ORDER = 0
_UNSEEN_PENALTY = 1.0
_GAIN_PER_DECADE = 1 << 24
_LEVELS_PER_DECADE = 32
_FEATURE_GROUP_KEY = ["lang", "order"]
_COUNTS_SCHEMA = "lang string, order int, feature string, count bigint"
_NGRAMS_SCHEMA = "word_hash bigint, order int, feature string"
_PARTIAL_SCORES_SCHEMA = "has_letter boolean, n_words bigint, gains array<bigint>, rare array<struct<word: string, uses: bigint>>"


def train_language_model(
    labelled_df: DataFrame, *, max_order: int = 5, max_rows: int | None = None
) -> DataFrame:
    """Train a word and n-gram frequency model on the rows of ``labelled_df`` with non-null ``text`` and ``lang``.

    Returns a materialized DataFrame ``(lang, order, feature, log_frequency)``, where ``order`` is the n-gram length
    or 0 for a word, and frequencies are relative to all features of that language and order. Features are not filtered
    by frequency or length. Duplicate rows are counted each time, and empty input produces an empty model.

    Set ``max_rows`` to cap the model size. The limit is split evenly across (language, order) groups, each of which
    keeps its most frequent features. Ties at the cutoff are broken by hash.
    """
    if max_order < 1:
        raise InvalidRequest("max_order must be positive")
    texts = labelled_df.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    return materialize_with_cleanup(
        labelled_df.sparkSession,
        partial(_feature_log_frequencies, texts, max_order, max_rows),
    ).rows


@keeps_columns
def identify_languages(
    documents: DataFrame, model: DataFrame, *, broadcast_bytes: int = 8 << 20
) -> DataFrame:
    """Add ``lang_pred``, the language with the highest mean log frequency over the text's words, and its ``score``.

    A word found in ``model`` for any language is scored directly. Other words back off to the mean over their longest
    known n-grams. A feature missing from a language gets a tenth of the frequency of the rarest feature of that order.
    The score, from 0 to 1, is the predicted language's share of the geometric mean frequencies. At most
    ``broadcast_bytes`` of the model are broadcast; this limit does not affect the result.

    Ties resolve to the first language by name, as does text whose letters are all unknown to the model. Null text, text
    without letters, and any text scored with an empty model get ``und`` with score 0. Texts are never truncated.
    Predictions depend only on the text, so null ids and duplicate rows are allowed.
    """
    if not (languages := _collect_languages(model)):
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    keyed_df = with_row_key(documents)
    predictions = materialize_with_cleanup(
        documents.sparkSession,
        lambda: _Scorer(model, languages).verdicts(keyed_df, broadcast_bytes),
    )
    return join_on_row_key(keyed_df, predictions.rows, "left").drop(*ROW_KEY)


class _Scorer:
    """Scores texts against a model pivoted to one row per feature, with an array of per-language ``gains``.

    Both sides of every join here grow with the corpus, so the joins always use sort-merge instead of broadcast.
    """

    def __init__(self, model: DataFrame, languages: Sequence[str]) -> None:
        min_by_order = dict(
            model.groupBy("order").agg(F.min("log_frequency")).collect()
        )
        min_log_freqs = collection_literal(
            [min_by_order.get(order) for order in range(max(min_by_order) + 1)],
            "array<double>",
        )
        gain = F.floor(
            (F.col("log_frequency") - F.get(min_log_freqs, "order") + _UNSEEN_PENALTY)
            * _GAIN_PER_DECADE
        )
        gains = F.array(
            *(
                F.sum(F.when(F.col("lang") == lang, F.col("gain")).otherwise(0))
                for lang in languages
            )
        )
        features_df = (
            model.withColumn("gain", gain)
            .groupBy("order", "feature")
            .agg(gains.alias("gains"))
        )
        self._languages = languages
        self._features = MaterializedFrame(features_df).rows
        self._known = self._features.filter(
            F.col("order") == _WORD_FEATURE_ORDER
        ).selectExpr("feature AS word", "gains")
        self._gram_orders = sorted(
            min_by_order.keys() - {_WORD_FEATURE_ORDER}, reverse=True
        )

    def verdicts(self, keyed_df: DataFrame, broadcast_bytes: int) -> DataFrame:
        """Return ``lang_pred`` and ``score`` for each row key."""
        common = keyed_df.sparkSession.sparkContext.broadcast(
            self._commonest(broadcast_bytes)
        )
        texts = keyed_df.select(*ROW_KEY, "text")
        scores_df = map_batches(
            texts,
            partial(_score_common_words, common),
            f"{ROW_KEY_SCHEMA}, {_PARTIAL_SCORES_SCHEMA}",
        )
        scores_df = MaterializedFrame(
            scores_df.withColumn("row_no", F.monotonically_increasing_id())
        ).rows
        common.destroy()

        rare_df = scores_df.select("row_no", F.inline("rare")).withColumn(
            "word_hash", F.xxhash64("word")
        )
        rare_gains_df = join_lookup(
            rare_df,
            self._word_gains(rare_df.select("word").distinct()).hint("merge"),
            ["word_hash"],
        )
        rare_totals_df = rare_gains_df.groupBy("row_no").agg(
            self._each(lambda gain: F.sum(gain * F.col("uses"))).alias("further")
        )
        totals = F.coalesce(
            F.zip_with("gains", "further", lambda left, right: left + right), "gains"
        )
        return self._decided(
            with_columns_computed_once(
                scores_df.join(rare_totals_df.hint("merge"), "row_no", "left"),
                totals=totals,
            )
        )

    def _commonest(self, max_bytes: int) -> tuple[pa.Array, np.ndarray]:
        """Return the most frequent words that fit in ``max_bytes``, and each language's gains for them.

        Each row of gains ends with a 0 for all other words. The cutoff comes from a histogram of each word's maximum
        gain, which avoids sorting the vocabulary.
        """
        bucket = F.floor(F.array_max("gains") * _LEVELS_PER_DECADE / _GAIN_PER_DECADE)
        size = F.octet_length("word") + 4 * (len(self._languages) + 1)
        histogram = sorted(
            self._known.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True
        )
        cumulative_bytes = accumulate(size for _, size in histogram)
        top_buckets = [
            bucket_id
            for (bucket_id, _), total in zip(histogram, cumulative_bytes)
            if total <= max_bytes
        ]
        words = self._known.filter(bucket.isin(top_buckets)).toArrow()
        gains = (
            flatten_lists(words["gains"])[0]
            .astype(np.int32)
            .reshape(-1, len(self._languages))
        )
        return as_contiguous_array(words["word"]), np.pad(gains.T, ((0, 0), (0, 1)))

    def _word_gains(self, words: DataFrame) -> DataFrame:
        """Return ``(word_hash, gains)`` for the distinct ``words`` that match the model directly or by n-gram."""
        joined_df = words.join(self._known.hint("merge"), "word", "left").withColumn(
            "word_hash", F.xxhash64("word")
        )
        n_unseen = F.count_if(F.col("gains").isNull())
        steps = [MaterializedFrame(joined_df, unseen=n_unseen)]
        # The longest n-grams resolve nearly all unseen words, so all shorter orders share one pass over the rest.
        for orders in (self._gram_orders[:1], self._gram_orders[1:]):
            if orders and steps[-1].observed["unseen"]:
                unseen_df = steps[-1].rows.filter("gains IS NULL").drop("gains")
                backoff_df = self._backed_off(unseen_df, orders).hint("merge")
                steps.append(
                    MaterializedFrame(
                        unseen_df.join(backoff_df, "word_hash", "left"), unseen=n_unseen
                    )
                )
        matched_dfs = (step.rows.filter("gains IS NOT NULL") for step in steps)
        return reduce(lambda acc, df: acc.unionByName(df), matched_dfs).drop("word")

    def _backed_off(self, words: DataFrame, orders: Sequence[int]) -> DataFrame:
        """Return ``(word_hash, gains)``, averaging each word's known n-grams at the highest matching order."""
        ngrams_df = map_batches(words, partial(_ngrams_by_word, orders), _NGRAMS_SCHEMA)
        features_df = self._features.filter(F.col("order").isin(orders))
        matched_df = join_lookup(
            ngrams_df, features_df.hint("merge"), ["order", "feature"]
        )
        mean_gains = self._each(lambda gain: F.floor(F.sum(gain) / F.count("*")))
        by_order_df = matched_df.groupBy("word_hash", "order").agg(
            mean_gains.alias("gains")
        )
        return by_order_df.groupBy("word_hash").agg(
            F.max_by("gains", "order").alias("gains")
        )

    def _decided(self, scores_df: DataFrame) -> DataFrame:
        max_total = F.col("best")
        scale = F.greatest("n_words", F.lit(1)) * _GAIN_PER_DECADE
        best_lang = F.element_at(
            collection_literal(self._languages, "array<string>"),
            F.array_position("totals", max_total).cast("int"),
        )
        normalizer = F.aggregate(
            "totals",
            F.lit(0.0),
            lambda acc, total: acc + F.pow(10, (total - max_total) / scale),
        )
        prediction_cols = (
            F.when(F.col("has_letter"), best_lang)
            .otherwise(UNDETERMINED)
            .alias("lang_pred"),
            F.when(F.col("has_letter"), 1 / normalizer).otherwise(0.0).alias("score"),
        )
        return (
            with_columns_computed_once(scores_df, best=F.array_max("totals"))
            .select(*ROW_KEY, *prediction_cols)
            .distinct()
        )

    def _each(self, agg_fn: Callable[[Column], Column]) -> Column:
        """Apply ``agg_fn`` to each language's gains and return the results as an array column."""
        return F.array(
            *(agg_fn(F.col("gains")[i]) for i in range(len(self._languages)))
        )


def _collect_languages(rows: DataFrame) -> list[str]:
    languages = [
        row.lang
        for row in rows.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    ]
    if len(languages) > MAX_LANGUAGES:
        raise InvalidRequest(
            f"a model can tell at most {MAX_LANGUAGES} languages apart"
        )
    return sorted(languages)


def _feature_log_frequencies(
    texts: DataFrame, max_order: int, max_rows: int | None
) -> DataFrame:
    word_counts_df = MaterializedFrame(
        _sum_counts(map_batches(texts, _count_words, _COUNTS_SCHEMA))
    ).rows
    n_groups = len(_collect_languages(word_counts_df)) * (max_order + 1)
    counts = word_counts_df.unionByName(
        MaterializedFrame(
            _sum_counts(
                map_batches(
                    word_counts_df, partial(_count_ngrams, max_order), _COUNTS_SCHEMA
                )
            )
        ).rows
    )
    features_df = (
        counts
        if max_rows is None
        else _top_features(counts, max_rows // max(1, n_groups))
    )
    # Safe to broadcast: there is one row per language and order, and the language count was validated above.
    totals_df = F.broadcast(
        counts.groupBy(*_FEATURE_GROUP_KEY).agg(F.sum("count").alias("total"))
    )
    log_frequency = F.log10(F.col("count") / F.col("total"))
    return features_df.join(totals_df, _FEATURE_GROUP_KEY).select(
        *_FEATURE_GROUP_KEY, "feature", log_frequency.alias("log_frequency")
    )


def _top_features(counts: DataFrame, max_per_group: int) -> DataFrame:
    """Keep at most ``max_per_group`` top features per language and order, using a histogram to find each cutoff."""
    if max_per_group < 1:
        raise InvalidRequest("max_rows leaves no room for every language and order")
    sort_key = F.struct("count", F.pmod(F.xxhash64("feature"), F.lit(16)).alias("lot"))
    histogram_df = counts.groupBy(*_FEATURE_GROUP_KEY, sort_key.alias("standing")).agg(
        F.count("*").alias("features")
    )
    cumulative_count = F.sum("features").over(
        Window.partitionBy(*_FEATURE_GROUP_KEY).orderBy(F.desc("standing"))
    )
    top_buckets_df = histogram_df.withColumn(
        "fits", cumulative_count <= max_per_group
    ).filter("fits")
    cutoffs_df = top_buckets_df.groupBy(*_FEATURE_GROUP_KEY).agg(
        F.min("standing").alias("edge")
    )
    return (
        counts.join(F.broadcast(cutoffs_df), _FEATURE_GROUP_KEY)
        .filter(sort_key >= F.col("edge"))
        .drop("edge")
    )


def _tokenize(column: pa.Array) -> TokenizedTexts:
    cleaned = pc.replace_substring_regex(column, r"[^\pL\pM\x00-\x7F]+", " ")
    return TokenizedTexts.of(TextBuffer.of(pc.utf8_lower(cleaned)), _WORD_BYTE)


def _extract_ngrams(words: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return all n-grams and their source word indices. Unigrams skip padding, as a lone space is uninformative."""
    padded = TextBuffer.of(
        pc.binary_join_element_wise(" ", words, " ", "") if order > 1 else words
    )
    char_offsets = np.append(
        np.flatnonzero(padded.data & 0xC0 != 0x80), len(padded.data)
    )
    word_offsets = np.searchsorted(char_offsets, padded.offsets)
    counts = np.maximum(np.diff(word_offsets) - order + 1, 0)
    starts = concat_ranges(word_offsets[:-1], counts)
    return padded.pieces(
        char_offsets[starts], char_offsets[starts + order]
    ).strings(), parent_indices(lengths_to_offsets(counts))


def _count_words(batch: pa.RecordBatch) -> list:
    words = _tokenize(batch["text"])
    languages = batch["lang"].dictionary_encode()
    lang_indices = np.repeat(
        languages.indices.to_numpy().astype(np.int64), np.diff(words.offsets)
    )
    packed_keys, counts = np.unique(
        lang_indices << 32 | words.codes, return_counts=True
    )
    orders = np.full(len(packed_keys), _WORD_FEATURE_ORDER, np.int32)
    return [
        languages.dictionary.take(packed_keys >> 32),
        orders,
        words.vocabulary.take(packed_keys & 0xFFFFFFFF),
        counts,
    ]


def _count_ngrams(max_order: int, batch: pa.RecordBatch) -> list:
    def count_for_order(order: int) -> pa.Table:
        ngrams, word_indices = _extract_ngrams(batch["feature"], order)
        occurrences = pa.table(
            {
                "lang": batch["lang"].take(word_indices),
                "feature": ngrams,
                "count": batch["count"].take(word_indices),
            }
        )
        totals = occurrences.group_by(["lang", "feature"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        orders = pa.array(np.full(len(totals), order, np.int32))
        return totals.select(["lang", "feature", "count_sum"]).add_column(
            1, "order", orders
        )

    return [
        as_contiguous_array(column)
        for column in pa.concat_tables(
            map(count_for_order, range(1, max_order + 1))
        ).columns
    ]


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "order", "feature").agg(F.sum("count").alias("count"))


def _score_common_words(common: Broadcast, batch: pa.RecordBatch) -> list:
    """For each text, sum the gains of words in the broadcast vocabulary and count occurrences of each other word."""
    (common_words, gains), words = common.value, _tokenize(batch["text"])
    common_indices = (
        pc.index_in(words.vocabulary, common_words).fill_null(-1).to_numpy()
    )
    totals = np.column_stack(
        [
            segment_sums(
                lang_gains[common_indices].astype(np.int64)[words.codes], words.offsets
            )
            for lang_gains in gains
        ]
    )
    rare_positions = np.flatnonzero((common_indices < 0)[words.codes])
    row_indices = np.searchsorted(words.offsets, rare_positions, "right") - 1
    packed_keys, counts = np.unique(
        row_indices << 32 | words.codes[rare_positions], return_counts=True
    )
    rare_words = pa.StructArray.from_arrays(
        [words.vocabulary.take(packed_keys & 0xFFFFFFFF), counts], ["word", "uses"]
    )
    row_bounds = np.arange(len(batch) + 1)
    return [
        *(batch[name] for name in ROW_KEY),
        pc.match_substring_regex(batch["text"], r"\pL").fill_null(False),
        np.diff(words.offsets),
        list_array(totals.ravel(), row_bounds * len(gains)),
        list_array(rare_words, np.searchsorted(packed_keys >> 32, row_bounds)),
    ]


def _ngrams_by_word(orders: Sequence[int], batch: pa.RecordBatch) -> list:
    def extract_for_order(order: int) -> pa.Table:
        ngrams, word_indices = _extract_ngrams(batch["word"], order)
        columns = [
            batch["word_hash"].take(word_indices),
            np.full(len(ngrams), order, np.int32),
            ngrams,
        ]
        return pa.table(columns, ["word_hash", "order", "feature"])

    return [
        as_contiguous_array(column)
        for column in pa.concat_tables(map(extract_for_order, orders)).columns
    ]
