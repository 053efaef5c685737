from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_table,
    generate_text,
)
from tripstrata.llm.frames import text_or_empty
from tripstrata.llm.quality_rules import (
    LineLimits,
    apply_quality_rules,
    remove_frequent_lines,
    text_statistics,
)


def test_computes_statistics_per_text(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        "né ro <b>\t🙂": (3, 9, 2, 0, 0),
        "a\n \n \na\na \na": (4, 4, 0, 2, 0),
        "a a a a a": (5, 5, 0, 0, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "x a b c d e y a b c d e A b c d e": (17, 17, 0, 0, 10),
    }
    result_df = make_documents_df(spark, list(expected)).select(
        "text", text_statistics(text_or_empty())
    )
    assert {text: tuple(counts) for text, counts in result_df.collect()} == expected


def test_line_frequency_counts_distinct_documents_per_host(spark):
    bodies = [generate_text(seed, 12) for seed in range(7)]
    texts = [
        f"Page 1 of 20\n{bodies[0]}\n--\npage 2 OF 20.",
        f"{bodies[1]}\n--\nPage 3 of 7",
        f"{bodies[2]}\n--\n  Page 12, of 9\r",
        "Page 1 of 2\nlittle else",
        # On the second host, only two distinct documents contain the line; repeats don't count.
        f"{bodies[4]}\nPage 1 of 2\nPage 1 of 2\nPage 1 of 2",
        *[f"{bodies[5]}\nPage 1 of 2"] * 3,
    ]
    ids = [0, 1, 2, 3, 4, 5, 5, 5]
    hosts = [None] * 4 + ["other"] * 4
    docs = make_documents_df(spark, texts, doc_id=ids, source=hosts)
    cleaned_df = remove_frequent_lines(
        docs, limits=LineLimits(always_allowed=2)
    ).orderBy("doc_id")
    assert cleaned_df.select("text", "n_removed_lines", "depleted").collect() == [
        (f"{bodies[0]}\n--", 2, False),
        (f"{bodies[1]}\n--", 1, False),
        (f"{bodies[2]}\n--", 1, False),
        ("little else", 1, True),
        *((text, 0, False) for text in texts[4:]),
    ]


def test_line_frequency_threshold_scales_with_host_size_up_to_cap(spark):
    footer = generate_text("footer", 40)
    sites = {"few": (40, 4), "many": (40, 5), "large": (100, 6), "too many": (100, 7)}
    pages = [
        (site, page < n_with_footer)
        for site, (n_pages, n_with_footer) in sites.items()
        for page in range(n_pages)
    ]
    texts = [
        generate_text(seed, 15) + f"\n{footer}" * has_footer
        for seed, (_, has_footer) in enumerate(pages)
    ]
    docs = make_documents_df(spark, texts, source=[site for site, _ in pages])
    result_df = apply_quality_rules(
        docs, limits=LineLimits(host_share=0.1, most_documents=6)
    )
    assert dict(result_df.where("NOT kept").groupBy("source").count().collect()) == {
        "many": 5,
        "too many": 7,
    }


def test_returns_all_edge_case_rows_unchanged(odd_documents):
    rows = apply_quality_rules(odd_documents).collect()
    assert [row.text for row in rows] == make_edge_case_table()["text"].to_pylist()
    assert [row.statistics.n_words for row in rows if row.kept] == [
        60_000,
        30,
        30,
        30,
        30,
    ]
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(no_documents):
    assert apply_quality_rules(no_documents).collect() == []
