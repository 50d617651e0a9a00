"""Predefined jobs that run the corpus operators on a directory of tables with production parameters.

The operators produce texts, spans and files. These jobs summarize them with counts and digests, one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarn.llm.decontamination import find_contamination
from tarn.llm.expressions import text_or_empty
from tarn.llm.frames import select_id_and_text
from tarn.llm.identifiers import IDENTIFIER_KINDS
from tarn.llm.languages import identify_languages, train_language_model
from tarn.llm.pieces import decode_pieces, encode_pieces
from tarn.llm.quality import apply_quality_rules
from tarn.llm.sanitization import sanitize
from tarn.llm.sentence_spans import remove_repeated_sentences
from tarn.llm.sharding import assign_shards
from tarn.llm.similarity import near_duplicate_groups
from tarn.llm.spans import total_length
from tarn.llm.suffix_ranks import remove_repeated_bytes
from tarn.llm.token_files import read_token_files, write_token_files
from tarn.session import new_scratch_dir
from tarn.sources.tables import read_table

SHARDS = 24
END_OF_DOCUMENT_ID = 2
# Tokenizer files, relative to TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards of roughly equal size in bytes."""
    documents = _read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    return assign_shards(documents, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personal identifiers (PII) in each document, along with terms that could reveal them."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return sanitize(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_by_kind("term")).cast("bigint").alias("n_term"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether they decode to the original text."""
    return check_round_trip(_read_documents(spark, data_dir))


def check_round_trip(documents: DataFrame, model: str = PIECE_MODEL) -> DataFrame:
    """Return ``(doc_id, ids, n_tokens, round_trip)`` for each document.

    ``round_trip`` is true if the ids decode to the original text. Null text is treated as empty.
    """
    decoded_df = decode_pieces(
        encode_pieces(select_id_and_text(documents), model), model
    )
    round_trip = (F.col("decoded") == text_or_empty()).alias("round_trip")
    return decoded_df.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), round_trip
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the token ids of all documents to seekable compressed files, then read them back and summarize them."""
    output = output or new_scratch_dir(spark, "tokens")
    write_token_files(
        _read_documents(spark, data_dir),
        output,
        BYTE_TOKENIZER,
        end_id=END_OF_DOCUMENT_ID,
    )
    tokens_df = read_token_files(spark, output, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once in the corpus."""
    deduplicated_df = remove_repeated_bytes(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", *_removal_metrics(), F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence sequences that appear earlier in the corpus and return the deduplicated texts."""
    deduplicated_df = remove_repeated_sentences(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", *_removal_metrics(), F.col("deduplicated").alias("text")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ten consecutive words of a benchmark item."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line and report whether the remaining text passes the quality rules."""
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = apply_quality_rules(_read_documents(spark, data_dir))
    return quality_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "n_lost_words"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on a 75% split of the documents and predict the language of every document."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return identify_languages(documents.drop("lang"), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


JOBS = (
    balanced_shards,
    personal_data,
    piece_round_trip,
    token_file_round_trip,
    near_duplicates,
    repeated_bytes,
    repeated_sentences,
    benchmark_contamination,
    quality_verdicts,
    predicted_languages,
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_id_and_text(read_table(spark, data_dir, "documents"))


def _removal_metrics() -> list[Column]:
    return [
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        total_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
    ]
