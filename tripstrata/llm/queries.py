"""Queries that apply the corpus operators to a data directory and return one row per document.

`documents`  `doc_id`, `text`, `lang`, `source` and `n_chars`
`labels`     `doc_id` and `quality` (0 or 1) of the reviewed documents
`benchmark`  `item_id` and `text` of the test items that must be excluded from training
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm import bpe
from tripstrata.llm.decontamination import with_contamination
from tripstrata.llm.frames import text_or_empty
from tripstrata.llm.jaccard_join import find_similarity_groups
from tripstrata.llm.language_id import LanguageIdentifier
from tripstrata.llm.licenses import with_licenses
from tripstrata.llm.quality_classifier import MIN_SCORE, QualityClassifier
from tripstrata.llm.quality_rules import apply_quality_rules
from tripstrata.llm.resharding import Shards, document_size
from tripstrata.llm.secret_examples import train_baseline_scanner
from tripstrata.sources.data_folder import read_table, table_path
from tripstrata.sources.files import scratch_folder

SHARD_COUNT = 8
VOCABULARY = "byte_bpe_multi_50k"


def is_held_out() -> Column:
    """Check whether a document is in the 25% holdout split reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labels in `data_dir`, excluding the holdout split."""
    labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return QualityClassifier.train(read_table(spark, data_dir, "documents"), labels_df)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes after per-source line removal."""
    results_df = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return results_df.select(
        "doc_id", "statistics.*", "base_failed", "kept", "n_removed_lines"
    )


def equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the table into eight shards of equal byte size and return document locations."""
    old_shards = Shards.measure(spark, table_path(data_dir, "documents"))
    new_shards = old_shards.reshard(
        old_shards.equal_capacities(SHARD_COUNT), scratch_folder(spark).path
    )
    return new_shards.read().select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and which items it matches."""
    documents_df = read_table(spark, data_dir, "documents")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return with_contamination(
        documents_df, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted language, its margin and the accepted one (`und` for a low margin)."""
    documents_df = read_table(spark, data_dir, "documents")
    identifier = LanguageIdentifier.train(documents_df.where(~is_held_out()))
    return identifier.with_language(documents_df).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("language.best").alias("lang_pred"),
        F.col("language.margin").alias("score"),
        F.col("language.accepted").alias("lang_accepted"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and links at Jaccard similarity >= 0.8 on five-word shingles."""
    return find_similarity_groups(read_table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidate secrets in each document and locate those classified as secrets."""
    documents_df = read_table(spark, data_dir, "documents")
    secrets = F.filter("findings", lambda finding: finding["is_secret"])
    scanned_df = train_baseline_scanner(documents_df).with_findings(documents_df)
    return scanned_df.select(
        "doc_id",
        F.size("findings").cast("long").alias("n_candidates"),
        F.size(secrets).cast("long").alias("n_secrets"),
        F.transform(secrets, lambda secret: secret.dropFields("is_secret")).alias(
            "secrets"
        ),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-containment license and the names of all detected licenses."""
    best_match = F.get("licenses", 0)
    return with_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["containment"].alias("containment"),
        F.array_join("licenses.license", ",").alias("all_licenses"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the `MIN_SCORE` threshold."""
    documents_df = read_table(spark, data_dir, "documents")
    scored_df = train_quality_classifier(spark, data_dir).with_scores(documents_df)
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning the token count and checksums of both outputs."""
    vocabulary = bpe.Vocabulary.read(VOCABULARY)
    return bpe.with_round_trip(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("encoding.token_ids").cast("long").alias("n_tokens"),
        F.sha2("encoding.packed_ids", 256).alias("ids_sha256"),
        F.sha2("encoding.decoded", 256).alias("decoded_sha256"),
    )
