"""Corpus pipeline: quality filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes a Spark session, the previous stage's output, and the data folder containing the
labels and benchmark tables. All stages but the last preserve their input columns, including extra
ones. Null and empty texts pass through unless the classifier rejects them, long texts are not
truncated, the second stage removes duplicate rows, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm import bpe
from tripstrata.llm.decontamination import decontaminate
from tripstrata.llm.frames import text_or_empty, unique_column_name
from tripstrata.llm.jaccard_join import drop_near_duplicates
from tripstrata.llm.queries import VOCABULARY, train_quality_classifier
from tripstrata.llm.secret_examples import train_baseline_scanner
from tripstrata.sources.data_folder import read_table
from tripstrata.sources.files import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labels in `sf_dir` and drop the documents it rejects."""
    return train_quality_classifier(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _apply_text_transform(docs, lambda df: decontaminate(df, benchmark_df))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys with `[SECRET]` without dropping any documents."""
    return _apply_text_transform(docs, train_baseline_scanner(docs).redact)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `token_ids`, `n_tokens` and a round-trip check flag."""
    return bpe.with_round_trip(docs, bpe.Vocabulary.read(VOCABULARY)).select(
        "doc_id",
        "lang",
        "source",
        "encoding.token_ids",
        F.size("encoding.token_ids").cast("long").alias("n_tokens"),
        (F.col("encoding.decoded") == text_or_empty().cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        path = (scratch_dir / name).path
        result_df.write.parquet(path)
        docs = spark.read.schema(result_df.schema).parquet(path)
    return docs


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and recompute `n_chars` for rows whose text length changed."""
    old_length_col = unique_column_name(docs, "length_before")
    length = F.length("text")
    transformed_df = transform(docs.withColumn(old_length_col, length))
    n_chars = F.when(length != F.col(old_length_col), length).otherwise(
        F.col("n_chars")
    )
    return transformed_df.withColumn("n_chars", n_chars).drop(old_length_col)
