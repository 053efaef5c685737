import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
)
from tripstrata.llm.decontamination import decontaminate, with_contamination

QUESTION = generate_text("question", 15)
QUESTION_WORDS = QUESTION.split()


def make_benchmark_df(spark, texts, ids=None):
    df = make_documents_df(spark, texts, doc_id=ids or range(len(texts)))
    return df.withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("hashes_per_scan", [2, 1000])
def test_reports_hit_counts_spans_and_item_ids(spark, hashes_per_scan):
    benchmark_df = make_benchmark_df(
        spark, [QUESTION, QUESTION, "Two words", "nameless"], [7, 10, 3, None]
    )
    texts = [
        " ".join(QUESTION_WORDS[:12]),
        "so: " + "-".join(QUESTION_WORDS[1:14]).upper() + "!",
        f"two, WORDS {QUESTION} and two words",
        f"{generate_text(3, 1020)} {QUESTION}",
        f"{generate_text(4, 19)} nameless",
        f"{generate_text(5, 20)} nameless",
    ]
    result_df = with_contamination(
        make_documents_df(spark, texts), benchmark_df, hashes_per_scan=hashes_per_scan
    )
    columns = ("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
    assert result_df.orderBy("doc_id").select(*columns).collect() == [
        (12, 0, [], [], False),
        (14, 13, [(1, 14)], [7, 10], True),
        (20, 19, [(0, 17), (18, 20)], [3, 7, 10], True),
        (1035, 15, [(1020, 1035)], [7, 10], False),
        (20, 1, [(19, 20)], [], True),
        (21, 1, [(20, 21)], [], False),
    ]


def test_drops_contaminated_documents_and_removes_benchmark_passages(spark):
    prefix = generate_text(1, 200)
    suffix = generate_text(2, 200)
    text_with_quote = f" «É» {prefix}.\n{QUESTION.title()}? {suffix}\n"
    texts = [f"{QUESTION} is all", text_with_quote, prefix, None]
    cleaned_df = decontaminate(
        make_documents_df(spark, texts), make_benchmark_df(spark, [QUESTION])
    )
    assert cleaned_df.columns == make_documents_df(spark, []).columns
    assert dict(cleaned_df.select("doc_id", "text").collect()) == {
        1: f" «É» {prefix}.\n{suffix}\n",
        2: prefix,
        3: None,
    }


def test_handles_edge_case_rows(spark, odd_documents):
    long_text_suffix = " ".join(generate_text("long", 60_000).split()[-13:])
    benchmark_df = make_benchmark_df(
        spark,
        [
            None,
            "",
            generate_text("again", 20),
            generate_text("unnamed", 13),
            long_text_suffix,
        ],
    )
    rows = with_contamination(odd_documents, benchmark_df).collect()
    hits = [(row.doc_id, row.n_hit) for row in rows if row.n_hit]
    assert hits == [(9, 13), (50, 20), (50, 20), (50, 20), (None, 13)]
    assert len(rows) == odd_documents.count()
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_corpus_or_benchmark(spark, no_documents):
    assert (
        decontaminate(no_documents, make_benchmark_df(spark, [QUESTION])).collect()
        == []
    )
    assert (
        decontaminate(
            make_documents_df(spark, [QUESTION]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
