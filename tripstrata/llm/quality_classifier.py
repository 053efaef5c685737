"""Train a text quality classifier on labelled documents and use it to score a corpus.

The model uses gradient-boosted trees over character, word and line statistics. It needs no
vocabulary, so it generalizes across languages. Scoring requires no shuffle.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.batches import RaggedArray, WordSpans, batch_udf, shingle_hashes
from tripstrata.llm.trees import BoostedTrees

MAX_TRAINING_ROWS = 30_000
MIN_SCORE = 0.7

# Byte classes whose proportions are used as features. All other ASCII bytes form one extra class.
_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "newline": b"\n",
    "stop": b".,;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>",
    "beyond_ascii": bytes(range(128, 256)),
}


@dataclass(frozen=True)
class QualityClassifier:
    """Predicts the probability that a document would be labelled good, based only on its text.

    Null text is treated as empty, long texts are not truncated, and identical texts get the same
    score. If the training data has no negative labels, `model` is None and every score is 1.
    """

    model: BoostedTrees | None

    @classmethod
    def train(
        cls,
        documents_df: DataFrame,
        labels_df: DataFrame,
        training_rows: int = MAX_TRAINING_ROWS,
    ) -> QualityClassifier:
        """Train on documents with a `quality` of 0 or 1 in `labels_df`, joined on `doc_id`.

        At most `training_rows` documents are sampled by ID hash, and only their features are
        collected to the driver. If an ID has multiple labels, the minimum is used.
        """
        sampled_labels_df = (
            labels_df.where(F.col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
            .join(documents_df.select("doc_id").distinct(), "doc_id")
            .orderBy(F.xxhash64("doc_id"))
            .limit(training_rows)
        )
        features_udf = batch_udf(
            documents_df.sparkSession, _statistics_as_lists, "array<double>"
        )
        training_table = (
            documents_df.select("doc_id", "text")
            .join(F.broadcast(sampled_labels_df), "doc_id")
            .select("doc_id", "quality", features_udf("text").alias("statistics"))
            .groupBy("doc_id", "quality")
            .agg(F.min("statistics").alias("statistics"))
            .toArrow()
            .sort_by("doc_id")
        )
        labels = training_table["quality"].to_numpy()
        if labels.all():
            return cls(None)
        features = RaggedArray.of_lists(
            training_table["statistics"].combine_chunks()
        ).values
        return cls(BoostedTrees.fit(features.reshape(len(training_table), -1), labels))

    def with_scores(self, documents_df: DataFrame) -> DataFrame:
        """Add a `score` column with each document's quality score."""
        return documents_df.withColumn("score", self._score(documents_df.sparkSession))

    def keep_good(
        self, documents_df: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows scoring at least `min_score`, leaving their columns unchanged."""
        return documents_df.where(self._score(documents_df.sparkSession) >= min_score)

    def _score(self, spark: SparkSession) -> Column:
        if self.model is None:
            return F.lit(1.0)

        def score(texts: pa.Array) -> pa.Array:
            return pa.array(self.model.predict(compute_document_statistics(texts)))

        return batch_udf(spark, score, "double")("text")


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of finite features per text: its length and length-normalized ratios."""
    text_bytes = RaggedArray.of_texts(texts)
    words = WordSpans.of(text_bytes)
    hashes = words.hashes()
    shingles = shingle_hashes(hashes, 3)
    class_counts = _count_byte_classes(text_bytes)
    line_count = class_counts[:, list(_BYTE_CLASSES).index("newline")] + 1
    word_count = np.maximum(hashes.lengths, 1)
    first_bytes = text_bytes.values[words.starts.values]
    last_bytes = text_bytes.values[words.starts.values + words.sizes - 1]

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return hashes.holding(values).reduce() / word_count

    def in_byte_classes(values: np.ndarray, *class_names: str) -> np.ndarray:
        return np.isin(
            np.arange(256), list(b"".join(map(_BYTE_CLASSES.get, class_names)))
        )[values]

    return np.column_stack(
        [
            class_counts / np.maximum(text_bytes.lengths, 1)[:, None],
            hashes.lengths,
            hashes.lengths / line_count,
            mean_per_word(words.sizes),
            hashes.holding(words.sizes).reduce(np.maximum),
            mean_per_word(words.sizes <= 3),
            mean_per_word(in_byte_classes(first_bytes, "upper")),
            mean_per_word(in_byte_classes(last_bytes, "stop")),
            mean_per_word(in_byte_classes(last_bytes, "lower", "stop", "beyond_ascii")),
            mean_per_word(~hashes.run_starts()),
            hashes.distinct().lengths / word_count,
            shingles.distinct().lengths / np.maximum(shingles.lengths, 1),
        ]
    )


def _count_byte_classes(text_bytes: RaggedArray) -> np.ndarray:
    byte_to_class = np.full(256, len(_BYTE_CLASSES))
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in text_bytes]
    ).reshape(-1, 256)
    return histograms @ np.eye(len(_BYTE_CLASSES) + 1, dtype=np.int64)[byte_to_class]


def _statistics_as_lists(texts: pa.Array) -> pa.ListArray:
    features = compute_document_statistics(texts)
    return RaggedArray(
        features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
    ).to_lists()
