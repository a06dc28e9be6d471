"""Corpus operators exposed as ``(spark, data_dir) -> DataFrame`` queries over a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html). Each query applies its operator to the whole table. Where the operator returns texts
or lists, the query reports their SHA-256, which is enough to compare two runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
    xxhash64,
)

from martworks.llm.capture_index import build_capture_index
from martworks.llm.decontamination import find_contamination
from martworks.llm.frames import clean_text
from martworks.llm.language_id import identify_languages, train_language_models
from martworks.llm.near_dedup import MinHashConfig, find_near_duplicate_groups
from martworks.llm.piece_coding import decode_pieces, encode_pieces
from martworks.llm.substring_dedup import remove_repeated_passages
from martworks.llm.token_counts import count_tokens
from martworks.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from martworks.llm.warc import read_archives, write_archives
from martworks.session import new_scratch_dir
from martworks.sources.raw import raw_path

CONTEXT_TOKENS = 4096
HOLDOUT_MODULUS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(raw_path(data_dir, name))


def held_out() -> Column:
    """Return a predicate for the 20% holdout split. Documents with a null id are always held out."""
    return coalesce(
        crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0, lit(True)
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labelled documents, excluding the holdout split."""
    return train_toxicity(docs, labels.where(~held_out()))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word passages that occur in an earlier document and summarize the result per document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), width=13
    )
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
        "removed",
    )


def sentencepiece_coding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding restores the text."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_hash", xxhash64(clean_text("text"))
    )
    return decode_pieces(encode_pieces(docs)).select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_pieces"),
        "n_chunks",
        (xxhash64("decoded") == col("text_hash")).alias("round_trip"),
        "piece_ids",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed a 4,096-token context window."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark, and the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, width=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _hash_string_array(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
        "spans",
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashConfig(threshold=0.85)
    )


def warc_capture_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files in a scratch directory, read them back and build the capture index."""
    files = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_dir(spark, "archives")
    )
    index = build_capture_index(read_archives(files, payloads=False))
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_columns, "url_key", "position", "capture_no")


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Holdout documents are flagged for evaluation on unseen text."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "toxic_windows"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with models trained on the documents outside the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_models(docs.where(~held_out()))
    )
    return predictions.select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def _hash_string_array(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
