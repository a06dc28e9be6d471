"""Prepare raw documents for LLM training: filter, deduplicate, decontaminate, redact secrets and tokenize.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the directory with the ``labels`` and
``benchmark`` tables. It consumes the full output of the previous stage. All but the last preserve the input columns.

    spark-submit --py-files martworks.zip corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size, struct

from martworks import build_session
from martworks.llm.decontamination import drop_contaminated
from martworks.llm.frames import store
from martworks.llm.near_dedup import MinHashConfig, drop_near_duplicates
from martworks.llm.piece_coding import encode_pieces
from martworks.llm.queries import read_table, fit_toxicity_model
from martworks.llm.secret_scan import redact_secrets, train_tagger
from martworks.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression classifier predicts to be toxic. Null and empty texts are kept."""
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(docs.select("text", struct("*").alias("row")), model)
        .where("predicted = 0")
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingle similarity of at least 0.8), keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs, MinHashConfig(threshold=0.8, width=5))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with ``<SECRET>`` and update ``n_chars`` if present. No documents are dropped."""
    return redact_secrets(
        docs,
        train_tagger(docs),
        length="n_chars" if "n_chars" in docs.columns else None,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document into ``piece_ids`` and add the token count ``n_pieces`` (0 for null or empty text)."""
    return encode_pieces(docs).withColumn("n_pieces", size("piece_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece_coding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("tables_folder")
    parser.add_argument(
        "output_folder", help="a new folder for the encoded documents, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables_folder).write.parquet(arguments.output_folder)
