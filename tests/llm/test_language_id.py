import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    read_rows,
)
from tripstrata.llm.language_id import LanguageIdentifier
from tripstrata.llm.queries import document_languages

ENGLISH = "the weather was fine and the children played outside with their friends all morning"
GERMAN = (
    "das Wetter war schön und die Kinder spielten den ganzen Morgen mit ihren Freunden"
)


@pytest.fixture(scope="module")
def identifier(spark):
    texts = [GERMAN, ENGLISH, ENGLISH, "ignored", None]
    languages = ["de", "en", "en", None, "fr"]
    return LanguageIdentifier.train(make_documents_df(spark, texts, lang=languages))


def predict_languages(spark, identifier, *texts):
    return [
        row.language
        for row in identifier.with_language(make_documents_df(spark, texts)).collect()
    ]


def test_held_out_accuracy(spark, medium_data):
    ground_truth = read_rows(medium_data)
    rows = document_languages(spark, medium_data).collect()
    is_correct = [
        row.lang_pred == ground_truth[row.doc_id]["lang"]
        for row in rows
        if row.held_out
    ]
    assert len(rows) == len(ground_truth) and all(0 <= row.score <= 1 for row in rows)
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_trains_only_on_labelled_texts(identifier):
    assert list(identifier.dictionaries) == ["en", "de"]


def test_ignores_case_and_non_letter_characters(spark, identifier):
    plain, noisy = predict_languages(
        spark, identifier, "die kinder spielten", "DIE## Kinder, 7 spielten!"
    )
    assert plain == noisy and plain.accepted == "de"


def test_tie_resolves_to_most_frequent_language_and_is_rejected(spark, identifier):
    assert predict_languages(spark, identifier, "qqq") == [("en", 0, "und")]


def test_long_text_is_not_truncated(spark, identifier):
    (language,) = predict_languages(
        spark, identifier, f"{ENGLISH} " * 500 + f"{GERMAN} " * 2000
    )
    assert language.best == "de"


def test_handles_edge_case_rows(identifier, odd_documents):
    rows = identifier.with_language(odd_documents).collect()
    assert [row.doc_id for row in rows if row.language.best == "und"] == [0, 1, 2, 3, 4]
    assert len(rows) == odd_documents.count()
    assert_conflicting_columns_preserved(rows)


def test_handles_single_language_or_empty_training_set(
    spark, odd_documents, no_documents
):
    assert predict_languages(
        spark, LanguageIdentifier.train(odd_documents), GERMAN
    ) == [("en", 1, "en")]
    untrained_model = LanguageIdentifier.train(no_documents)
    assert predict_languages(spark, untrained_model, GERMAN) == [("und", 0, "und")]
    assert untrained_model.with_language(no_documents).collect() == []
