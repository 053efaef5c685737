from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm.corpus import make_documents_table, read_rows, write_corpus
from tripstrata.limits import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from tripstrata.llm.queries import equal_shards
from tripstrata.llm.resharding import Shards, Transfer
from tripstrata.llm.transport import solve_min_cost_flow

AMOUNTS_STRATEGY = st.lists(st.integers(0, 2), min_size=3, max_size=3)


@pytest.fixture
def uneven(spark, tmp_path):
    """Skewed shards of three, one and two files. Each file holds ten 10-byte documents."""
    for file_index, shard in enumerate([0, 0, 0, 1, 2, 2]):
        shard_dir = tmp_path / "old corpus" / f"shard={shard}"
        shard_dir.mkdir(parents=True, exist_ok=True)
        documents = make_documents_table(
            ["123456789"] * 10, doc_id=range(10 * file_index, 10 * file_index + 10)
        )
        pq.write_table(documents, shard_dir / f"part[{file_index}] 100%.parquet")
    return Shards.measure(spark, str(tmp_path / "old corpus"))


def assert_contiguous_slots(rows):
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


@settings(deadline=None, max_examples=300)
@given(
    AMOUNTS_STRATEGY,
    AMOUNTS_STRATEGY,
    st.lists(st.integers(0, 9), min_size=9, max_size=9),
)
def test_min_cost_flow_matches_brute_force(supplies, capacities, flat_costs):
    assume(sum(supplies) <= sum(capacities))
    costs = np.reshape(flat_costs, (3, 3))
    sources = np.repeat(range(3), supplies)
    sinks = np.repeat(range(3), capacities)
    min_cost = min(
        costs[sources, list(assignment)].sum()
        for assignment in permutations(sinks, len(sources))
    )
    flow = solve_min_cost_flow(supplies, capacities, costs)
    assert (flow * costs).sum() == min_cost and flow.min() >= 0
    assert (
        flow.sum(axis=1).tolist() == supplies and (flow.sum(axis=0) <= capacities).all()
    )


def test_reshard_moves_only_surplus_and_rewrites_only_affected_files(
    spark, tmp_path, uneven
):
    capacities = uneven.equal_capacities(4)
    assert sum(transfer.size for transfer in uneven.plan(capacities)) == 150 + 50
    resharded = uneven.reshard(capacities, tmp_path / "new")
    assert resharded.sizes() == {0: 150, 1: 150, 2: 150, 3: 150}
    assert [file in resharded.files for file in uneven.files] == [
        True,
        False,
        False,
        True,
        True,
        False,
    ]

    old_shard_by_doc = {row.doc_id: row.shard for row in uneven.read().collect()}
    new_rows = Shards.load(spark, tmp_path / "new").read().collect()
    assert sorted(row.doc_id for row in new_rows) == sorted(old_shard_by_doc)
    assert sum(row.shard != old_shard_by_doc[row.doc_id] for row in new_rows) == 20
    assert_contiguous_slots(new_rows)

    assert resharded.reshard(capacities, tmp_path / "again").files == resharded.files
    assert resharded.reshard([0, 600], tmp_path / "merged").sizes() == {1: 600}
    with pytest.raises(FileExistsError):
        uneven.reshard(capacities, tmp_path / "new")


def test_plan_minimizes_transfer_cost(uneven):
    plan = uneven.plan(
        [200, 100, 300], cost=lambda source, target: (source - target) ** 2
    )
    assert plan == [Transfer(0, 1, 100), Transfer(1, 2, 100)]
    with pytest.raises(ValueError, match="cannot take"):
        uneven.plan([599])


def test_reshard_preserves_edge_case_rows_without_broadcast(
    spark, configure, tmp_path, odd_documents
):
    configure(MAX_BROADCAST_ROWS.setting, 0)
    configure(MAX_GROUP_ROWS.setting, 2)
    odd_documents.selectExpr("*", "'own' AS shard").write.parquet(str(tmp_path / "old"))
    shards = Shards.measure(spark, str(tmp_path / "old"))
    resharded_df = shards.reshard(shards.equal_capacities(5), tmp_path / "new").read()
    assert_rows_equal(resharded_df.drop("shard", "slot"), odd_documents.collect())
    assert_contiguous_slots(resharded_df.collect())


def test_splits_sample_data_into_eight_balanced_shards(spark, medium_data):
    rows = equal_shards(spark, medium_data).collect()
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size
    max_doc_size = max(row.size for row in rows)
    assert sorted(row.doc_id for row in rows) == sorted(read_rows(medium_data))
    assert sorted(shard_sizes) == list(range(8))
    assert all(
        abs(size - shard_sizes.total() / 8) <= max_doc_size
        for size in shard_sizes.values()
    )
    assert_contiguous_slots(rows)


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        equal_shards(spark, write_corpus(tmp_path, make_documents_table([]))).collect()
        == []
    )


def test_min_cost_flow_scales_to_100k_files():
    sizes = np.random.default_rng(0).integers(1, 2**30, 100_000)
    capacity = sizes.sum() // 8 + 1
    flow = solve_min_cost_flow(
        sizes, [capacity] * 8, 1 - np.eye(len(sizes), 8, dtype=int)
    )
    assert (flow.sum(axis=1) == sizes).all() and (flow.sum(axis=0) <= capacity).all()
    assert (flow.diagonal() == sizes[:8]).all() and flow.min() == 0
    assert np.count_nonzero(flow) < len(sizes) + 8
