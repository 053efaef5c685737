import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    read_rows,
)
from tripstrata.llm.quality_classifier import (
    QualityClassifier,
    compute_document_statistics,
)
from tripstrata.llm.queries import quality_scores
from tripstrata.llm.trees import BoostedTrees, RandomForest


def text_of(seed):
    """Generate synthetic text: clean for even seeds, low-quality for odd seeds."""
    return generate_text(seed, 20 + seed).replace(" ", "$$$ " if seed % 2 else " ")


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [
        *((seed, 1 - seed % 2) for seed in range(40)),
        (1, 1),
        (2, None),
        (None, 0),
        (99, 0),
    ]
    training_df = make_documents_df(
        spark, [*map(text_of, range(40)), text_of(0)], doc_id=[*range(40), 0]
    )
    return QualityClassifier.train(
        training_df, make_labels_df(spark, labels), training_rows=30
    )


@pytest.mark.parametrize("model", [BoostedTrees, RandomForest])
def test_tree_models_learn_feature_interactions(model):
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = (np.hypot(features[:, 0], features[:, 2]) < 1.2).astype(int)
    scores = model.fit(features[:2000], labels[:2000]).predict(features[2000:])
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.93
    assert scores.min() >= 0 and scores.max() <= 1


def test_held_out_accuracy(spark, medium_data):
    ground_truth = read_rows(medium_data, "labels")
    rows = quality_scores(spark, medium_data).collect()
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in ground_truth]
    for quality in (0, 1):
        predictions = [
            row.predicted
            for row in held_out_rows
            if ground_truth[row.doc_id]["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.85 * len(predictions) > 0
    assert all(row.predicted == (row.score >= 0.7) for row in rows)


def test_drops_unseen_low_quality_documents(spark, classifier):
    filtered_df = classifier.keep_good(
        make_documents_df(spark, [text_of(seed) for seed in range(50, 56)])
    )
    assert [row.doc_id for row in filtered_df.collect()] == [0, 2, 4]


def test_statistics_are_finite_and_independent_of_batching():
    texts = pa.array([*EDGE_CASE_TEXTS, text_of(1), text_of(2)])
    batch_stats = compute_document_statistics(texts)
    per_row_stats = [
        compute_document_statistics(texts.slice(i, 1))[0] for i in range(len(texts))
    ]
    assert np.isfinite(batch_stats).all() and np.array_equal(batch_stats, per_row_stats)


def test_handles_edge_case_rows(classifier, odd_documents, no_documents):
    rows = classifier.with_scores(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(
        0 <= row.score <= 1 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert_conflicting_columns_preserved(rows)
    assert classifier.with_scores(no_documents).collect() == []


def test_keeps_all_documents_when_trained_without_labels(spark, odd_documents):
    untrained_model = QualityClassifier.train(odd_documents, make_labels_df(spark, []))
    assert untrained_model.keep_good(odd_documents).count() == odd_documents.count()
