import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import with_conflicting_columns
from tripstrata.llm.bpe import Vocabulary
from tripstrata.llm.token_counts import (
    TokenLedger,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)

COUNTS_SCHEMA = "source string, lang string, tokenizer string, n_tokens long"


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger.at(spark, tmp_path / "token ledger")


@pytest.fixture
def counts(spark):
    return lambda *rows: with_conflicting_columns(
        spark.createDataFrame(list(rows), COUNTS_SCHEMA)
    )


def test_totals_reflect_inserts_updates_and_deletes(ledger, counts):
    web_row = ("web", "en", "v1", 10)
    book_row = ("books", "de", "v1", 7)
    null_row = (None, None, "v1", None)
    ledger.commit(
        build_insert_deltas(counts(web_row, web_row, book_row, null_row)), "day/1"
    )
    ledger.commit(
        build_update_deltas(
            counts(web_row, null_row),
            counts(web_row[:3] + (4,), ("web", None, "v2", 1)),
        ),
        2,
    )
    ledger.commit(build_delete_deltas(counts(book_row)), "takedown [*]")

    assert ledger.batches() == ["day/1", "2", "takedown [*]"]
    assert_rows_equal(
        ledger.totals(), [("web", "en", "v1", 2, 14), ("web", None, "v2", 1, 1)]
    )
    assert_rows_equal(
        ledger.totals(as_of="day/1"),
        [
            ("web", "en", "v1", 2, 20),
            ("books", "de", "v1", 1, 7),
            (None, None, "v1", 1, 0),
        ],
    )
    assert_rows_equal(
        ledger.changes(2),
        [
            ("web", "en", "v1", 0, -6),
            (None, None, "v1", -1, 0),
            ("web", None, "v2", 1, 1),
        ],
    )


def test_commit_is_exactly_once_across_failures_and_retries(spark, ledger, counts):
    batch_df = build_insert_deltas(counts(("web", "en", "v1", 10)))
    with pytest.raises(Exception, match="lost on the way"):
        ledger.commit(
            batch_df.withColumn(
                "tokens", F.raise_error("lost on the way").cast("long")
            ),
            1,
        )
    assert ledger.totals().collect() == []
    reopened_ledger = TokenLedger.at(spark, ledger.folder.path)
    assert [ledger.commit(batch_df, 1), reopened_ledger.commit(batch_df, "1")] == [
        True,
        False,
    ]
    assert ledger.commit(build_insert_deltas(counts()), "empty")
    assert_rows_equal(reopened_ledger.totals(), [("web", "en", "v1", 1, 10)])


@pytest.mark.parametrize("row", [("web", "fr", "v1", 0), ("web", "en", "v1", 3)])
def test_rejects_delete_without_matching_insert(ledger, counts, row):
    ledger.commit(build_insert_deltas(counts(("web", "en", "v1", 10))), "first")
    with pytest.raises(ValueError, match="never added"):
        ledger.commit(build_delete_deltas(counts(row)), "second")
    assert ledger.batches() == ["first"]


def test_commits_streaming_micro_batches(spark, tmp_path, ledger, counts):
    counts(("web", "en", "v1", 1), ("web", "en", "v1", 2)).write.parquet(
        str(tmp_path / "counts")
    )
    stream_df = spark.readStream.schema(COUNTS_SCHEMA).parquet(str(tmp_path / "counts"))
    writer = (
        build_insert_deltas(stream_df)
        .writeStream.foreachBatch(ledger.commit)
        .trigger(availableNow=True)
    )
    writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    assert_rows_equal(ledger.totals(), [("web", "en", "v1", 2, 3)])


def test_counts_all_edge_case_rows(ledger, odd_documents):
    byte_vocab = Vocabulary.of("bytes", {bytes([byte]): byte for byte in range(256)})
    ledger.commit(build_insert_deltas(count_tokens(odd_documents, byte_vocab)), "all")
    expected_df = odd_documents.groupBy("source", "lang", F.lit("bytes")).agg(
        F.count("*"), F.sum(F.octet_length("text"))
    )
    assert_rows_equal(ledger.totals(), expected_df.collect())
