import pytest

from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    generate_text,
    write_corpus,
)
from tripstrata.limits import MAX_BROADCAST_ROWS
from tripstrata.llm import queries
from tripstrata.plain_sql import plain_sql

QUERIES_WITH_SQL = (
    queries.quality_rule_verdicts,
    queries.benchmark_contamination,
    queries.near_duplicate_groups,
)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, medium_data, query):
    assert_matches_sql(query(spark, medium_data), plain_sql(query), medium_data)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_edge_cases_match_reference_sql_without_broadcast(
    spark, configure, tmp_path, query
):
    configure(MAX_BROADCAST_ROWS.setting, 0)
    boilerplate_texts = [
        f"Menu {seed} | Home\n{generate_text(seed, 5 * seed)}\n\nmenu 7 home"
        for seed in range(9)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boilerplate_texts,
        "a b c d e " * 4,
        f"{generate_text(1, 40)} ONE",
    ]
    benchmark_items = [
        None,
        "",
        "...",
        "One",
        "école İstanbul",
        *(generate_text(n, 20) for n in range(9)),
        "one",
    ]
    data_dir = write_corpus(tmp_path, make_documents_table(texts), benchmark_items)
    assert_matches_sql(query(spark, data_dir), plain_sql(query), data_dir)
