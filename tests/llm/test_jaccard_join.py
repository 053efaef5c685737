import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
)
from tripstrata.llm import jaccard_join
from tripstrata.llm.batches import RaggedArray
from tripstrata.llm.components import connected_components
from tripstrata.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_components,
    find_similarity_groups,
)
from tripstrata.llm.parity_sketches import (
    SimilarityConfig,
    compute_bit_sketches,
    sketch,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = generate_text(rng.random(), rng.randrange(3)).split()
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Near duplicates around the threshold and band boundaries, plus many texts sharing a passage."""
    rng = random.Random(0)
    copies_by_size = {9: 4, 30: 6, 66: 12, 130: 90, 260: 6}
    near_duplicates = [
        apply_random_edits(
            generate_text(size, size), rng.randrange(2 + size // 40), rng
        )
        for size, n_copies in copies_by_size.items()
        for _ in range(n_copies)
    ]
    shared_passage_texts = [
        f"{generate_text('passage', 60)} {generate_text(seed, 2 + seed % 30)}"
        for seed in range(70)
    ]
    chain = [
        " ".join(generate_text("chain", 200).split()[start:][:94])
        for start in range(0, 100, 10)
    ]
    return rng.sample(
        [
            *near_duplicates,
            *shared_passage_texts,
            *chain,
            "a b",
            "A\tB",
            "b a",
            "É",
            "é",
        ],
        203,
    )


@pytest.fixture(scope="module")
def links(texts):
    return [
        (left_id, right_id, len(left_set & right_set) / len(left_set | right_set))
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(map(shingles, texts)), 2
        )
        if 5 * len(left_set & right_set) >= 4 * len(left_set | right_set)
    ]


def test_groups_match_brute_force_across_many_tiles(spark, monkeypatch, texts, links):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 8)
    roots, shingle_sets = list(range(len(texts))), list(map(shingles, texts))
    for left_id, right_id, _ in links:
        low, high = sorted((roots[left_id], roots[right_id]))
        roots = [low if root == high else root for root in roots]
    endpoints = [node for link in links for node in link[:2]]
    expected = [
        (
            doc_id,
            len(shingle_set),
            roots[doc_id],
            shingle_sets.index(shingle_set),
            endpoints.count(doc_id),
        )
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert_rows_equal(find_similarity_groups(make_documents_df(spark, texts)), expected)
    assert_rows_equal(
        find_similarity_components(make_documents_df(spark, texts)),
        [row[:-1] for row in expected],
    )


def test_groups_near_duplicates_without_cross_block_comparisons(spark, monkeypatch):
    member_counts = []
    original_texts_by_tile = jaccard_join._texts_by_tile

    def spy_texts_by_tile(candidates_df, members_df):
        member_counts.append(members_df.count())
        return original_texts_by_tile(candidates_df, members_df)

    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(jaccard_join, "_texts_by_tile", spy_texts_by_tile)
    near_duplicates = [f"{generate_text('page', 100)} visitor {i}" for i in range(800)]
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            make_documents_df(spark, near_duplicates)
        ).collect()
    ] == [0]
    assert sum(member_counts) < 2 * len(near_duplicates)


def test_skips_only_block_pairs_connected_to_same_component(spark):
    blocks = [(7, 1, 10, True), (7, 2, 10, True), (7, 3, 20, True), (7, 4, 10, False)]
    schema = "key long, block long, home long, connected boolean"
    blocks_df = spark.createDataFrame([*blocks, (8, 5, 20, True)], schema)
    expected = [(1, 3), (2, 3), (4, 1), (4, 2), (4, 3), (4, 4)]
    assert_rows_equal(jaccard_join._build_block_pairs(blocks_df), expected)


def test_pairs_match_brute_force_including_ties_at_threshold(spark, texts, links):
    shingle_sets = list(map(shingles, texts))
    representative_ids = {
        shingle_sets.index(shingle_set) for shingle_set in shingle_sets
    }
    expected = [link for link in links if representative_ids.issuperset(link[:2])]
    assert 0.8 in {jaccard for _, _, jaccard in expected}
    assert_rows_equal(find_similar_pairs(make_documents_df(spark, texts)), expected)


def test_deduplicates_edge_case_rows(odd_documents):
    duplicates_df = odd_documents.withColumn("doc_id", odd_documents.doc_id + 100)
    rows = drop_near_duplicates(odd_documents.union(duplicates_df)).collect()
    blank_text_ids = [100, 101, 102, 103]
    expected = [*range(10), 50, *blank_text_ids, None, None]
    assert sorted((row.doc_id for row in rows), key=expected.index) == expected
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(no_documents):
    assert find_similarity_groups(no_documents).collect() == []
    assert find_similarity_components(no_documents).collect() == []


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 700), st.floats(0, 1), st.integers(70, 100), st.integers())
def test_sets_at_similarity_threshold_share_a_join_key(
    n_shared, split_ratio, threshold_percent, seed
):
    n_differing = n_shared * (100 - threshold_percent) // threshold_percent
    words = [f"{seed}:{i}" for i in range(n_shared + n_differing)]
    split_index = round(split_ratio * n_differing)
    pair = pa.array(
        [" ".join(words[: n_shared + split_index]), " ".join(words[split_index:])]
    )
    config = SimilarityConfig(threshold_percent, shingle_words=1)
    left, right = sketch(pair, config, fine=False).to_pylist()
    assert {*left["own"], *left["above"]} & {*right["own"], *right["above"]}
    assert (
        np.bitwise_count(np.bitwise_xor(*compute_bit_sketches(config.sets(pair)))).sum()
        <= n_differing
    )


def test_sets_with_all_shingles_in_one_bucket_share_a_join_key(monkeypatch):
    colliding_sets = RaggedArray.of_lengths(
        np.array([1, 2, 4, 8, 1, 2, 4, 8, 16], np.uint64), np.array([4, 5])
    )
    monkeypatch.setattr(SimilarityConfig, "sets", lambda *_: colliding_sets)
    left, right = sketch(pa.array(["", ""]), SimilarityConfig(), fine=False).to_pylist()
    assert set(left["own"]) & set(right["own"])


def test_connected_components_on_long_shuffled_chain(spark):
    nodes = random.Random(0).sample(range(10, 70), 60)
    edges = [*zip(nodes, nodes[1:]), (3, 2), (2, 3), (5, 5)]
    result_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert_rows_equal(result_df, [(3, 2), *((node, 10) for node in range(11, 70))])
