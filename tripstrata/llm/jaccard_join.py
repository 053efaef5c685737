"""Self-join documents on the Jaccard similarity of their word shingles, with no false negatives.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each representative is indexed by enough cells of its parity sketch to guarantee that any similar
   set shares one (see `parity_sketches`). Documents indexed by the same cell form a bucket.
3. Large buckets usually come from a passage shared by unrelated documents. Their members are
   re-indexed by the rarest cells of a finer sketch, which leaves only near-duplicates together.
4. Documents that share buckets are partitioned into blocks of bounded size. Two blocks that share a
   bucket form a tile, in which one task filters pairs by Hamming distance and verifies them.

Each pair belongs to only one tile, so links (similar pairs) are counted per tile without being
materialized. Counting is linear in the number of links and is spread over as many tiles as needed.
When only components are required, large clusters are connected up front and their blocks are not
compared with each other, so the cost scales with the number of documents. Shingles are compared by
their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tripstrata.llm.batches import batch_udf
from tripstrata.llm.components import connected_components
from tripstrata.llm.frames import (
    Materializer,
    join_annotations,
    row_key,
    temporary_tables,
)
from tripstrata.llm.parity_sketches import (
    SKETCH_SCHEMA,
    SimilarityConfig,
    similar_sets,
    sketch,
)
from tripstrata.operators.joins import materialize_lookup
from tripstrata.session import checkpoint

# These settings only affect how work is distributed, never the result.
LARGE_BUCKET_THRESHOLD = 16
BLOCK_DOCUMENTS = 256
SHINGLES_PER_BLOCK = 500_000
NUM_ANCHORS = 4


def find_similarity_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per input row with its `doc_id`, similarity component and link count.

    Text is split into words on ASCII whitespace, and only A-Z is lowercased. A text shorter than
    the shingle size is a single shingle. Two documents are linked if their similarity is at or
    above the threshold.

    `n_shingles`         the size of the document's shingle set
    `component_id`       the smallest ID in its connected component, including its own
    `representative_id`  the smallest ID with an identical shingle set
    `n_links`            the number of other rows it is linked to

    Rows with no words, null text or a null ID have no links. Duplicate rows are treated like any
    other exact duplicates, and long texts are not truncated.
    """
    groups = _assign_components(documents, similarity, all_links=True)
    return groups.withColumn("n_links", F.expr("copies - 1 + links")).drop(
        "row", "copies", "links"
    )


def find_similarity_components(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the result of `find_similarity_groups` without `n_links`.

    This is much cheaper when there are many near-duplicates.
    """
    return _assign_components(documents, similarity, all_links=False).drop(
        "row", "copies", "links"
    )


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return all similar pairs of distinct shingle sets as `left_id`, `right_id` and `jaccard`.

    IDs are the `representative_id` values from `find_similarity_groups`, and `left_id < right_id`.
    """

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids, _, find_matches = _compare_tile(tile, similarity)
        id_pairs = [np.empty((0, 2), np.int64)]
        scores = [np.empty(0)]
        for probe, matches, jaccard in find_matches():
            id_pairs.append(
                np.column_stack([np.full(len(matches), ids[probe]), ids[matches]])
            )
            scores.append(jaccard)
        left_ids, right_ids = np.sort(np.concatenate(id_pairs)).T
        return pa.table(
            {
                "left_id": left_ids,
                "right_id": right_ids,
                "jaccard": np.concatenate(scores),
            }
        )

    with temporary_tables(documents.sparkSession) as materialize:
        sketches = _sketch_documents(documents, similarity, materialize)
        candidates, buckets = _find_candidates(
            documents, sketches, similarity, materialize
        )
        tiles = _build_tiles(
            candidates, buckets, _assign_clusters(buckets, candidates), materialize
        )
        return checkpoint(
            tiles.applyInArrow(
                find_tile_pairs, "left_id long, right_id long, jaccard double"
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one unchanged row with the smallest ID in each component.

    Rows without links are always kept. See `find_similarity_groups`.
    """
    groups = _assign_components(documents, similarity, all_links=False)
    duplicates = groups.where("copies > 1 OR doc_id != component_id")
    is_canonical = F.bool_and(F.col("doc_id") == F.col("component_id"))
    keep_flags = (
        duplicates.groupBy("row")
        .agg(is_canonical.alias("facts"), F.count("*").alias("rows"))
        .where(~F.col("facts") | (F.col("rows") > 1))
    )
    joined, keep_one_col = join_annotations(
        documents, row_key("text"), keep_flags, F.lit(1)
    )
    deduplicated = joined.where(F.col(keep_one_col)).dropDuplicates(["doc_id", "text"])
    return (
        joined.where(F.col(keep_one_col).isNull())
        .union(deduplicated)
        .drop(keep_one_col)
    )


def _assign_components(
    documents: DataFrame, similarity: SimilarityConfig, all_links: bool
) -> DataFrame:
    """Assign each row to a connected component.

    `links` counts links to rows with other shingle sets and is only complete if `all_links` is set.
    """
    with temporary_tables(documents.sparkSession) as materialize:
        sketches = _sketch_documents(documents, similarity, materialize)
        candidates, buckets = _find_candidates(
            documents, sketches, similarity, materialize
        )
        clusters = _assign_clusters(buckets, candidates)
        if not all_links:
            clusters = _mark_connected_clusters(clusters, candidates, similarity)
        known_edges = clusters.where("connected").selectExpr(
            "doc_id AS node", "home AS root", "0 AS links"
        )
        tiles = _build_tiles(candidates, buckets, clusters, materialize)
        edges = materialize(
            _find_tile_components(tiles, similarity, all_links).unionByName(known_edges)
        )
        components = connected_components(edges.select("node", "root"))
        component_lookup = materialize_lookup(
            edges.unionByName(components, allowMissingColumns=True)
            .groupBy(F.col("node").alias("representative_id"))
            .agg(F.min("root").alias("root"), F.sum("links").alias("links"))
        )
        return checkpoint(
            sketches.join(component_lookup, "representative_id", "left").selectExpr(
                "row",
                "row.doc_id",
                "size AS n_shingles",
                "coalesce(root, representative_id) AS component_id",
                "representative_id",
                "copies",
                "coalesce(links, 0) AS links",
            )
        )


def _sketch_documents(
    documents: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Compute each row's coarse sketch, and its shingle set's `copies` count and representative."""
    texts = documents.select(row_key("text").alias("row"), "text")
    sketches = materialize(_with_sketch(texts, similarity, fine=False)).withColumn(
        "fingerprint", F.when(F.col("row.doc_id").isNotNull(), F.col("fingerprint"))
    )
    duplicate_sets = materialize_lookup(
        sketches.where(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min("row").alias("first"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    representative_key = F.coalesce("first", "row")
    return sketches.join(duplicate_sets, "fingerprint", "left").withColumns(
        {
            "copies": F.coalesce("copies", F.lit(1)),
            "representative_id": representative_key["doc_id"].cast("long"),
            "represents": F.col("fingerprint").isNotNull()
            & (F.col("row") == representative_key),
        }
    )


def _with_sketch(
    texts: DataFrame, similarity: SimilarityConfig, fine: bool
) -> DataFrame:
    """Replace the `text` column with the fields of its sketch."""
    sketch_batch = partial(sketch, similarity=similarity, fine=fine)
    sketches = batch_udf(texts.sparkSession, sketch_batch, SKETCH_SCHEMA)("text")
    return (
        texts.withColumn("sketch", sketches)
        .select("*", "sketch.*")
        .drop("text", "sketch")
    )


def _find_candidates(
    documents: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates (representatives that share a bucket) with text, and their buckets."""
    representatives = sketches.where("represents").withColumnRenamed(
        "representative_id", "doc_id"
    )
    postings = representatives.select(
        "doc_id", F.explode(F.concat("own", "above")).alias("key")
    )
    coarse_buckets = materialize(_filter_shared_buckets(postings, materialize))
    is_large_bucket = F.col("members") > LARGE_BUCKET_THRESHOLD

    candidate_metadata = (
        coarse_buckets.groupBy("doc_id")
        .agg(F.bool_or(is_large_bucket).alias("crowded"))
        .join(representatives, "doc_id")
        .select("row", F.struct("doc_id", "size", "copies", "crowded").alias("facts"))
        .distinct()
    )
    texts, metadata_col = join_annotations(
        documents, row_key("text"), candidate_metadata, F.lit(1), "inner"
    )
    candidates = materialize(texts.select(f"{metadata_col}.*", "text").distinct())

    fine_buckets = _select_rarest_cells(
        candidates.where("crowded").select("doc_id", "text"), similarity, materialize
    )
    return candidates, materialize(
        _deduplicate_buckets(coarse_buckets.where(~is_large_bucket)).unionByName(
            fine_buckets
        )
    )


def _filter_shared_buckets(postings: DataFrame, materialize: Materializer) -> DataFrame:
    """Keep postings whose `key` occurs more than once, adding the bucket size as `members`.

    The counts table grows with the corpus, so it is never broadcast. Counts are partially
    aggregated before the shuffle, and the sort-merge join splits skewed partitions.
    """
    bucket_sizes = (
        postings.groupBy("key")
        .agg(F.count("*").alias("members"))
        .where(F.col("members") > 1)
    )
    return postings.join(materialize(bucket_sizes).hint("merge"), "key")


def _select_rarest_cells(
    texts: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return `key` and `doc_id` for shared cells among the `needed` rarest of each fine sketch."""
    both_bands = F.posexplode(F.array("own", "above")).alias("band", "keys")
    sketches = materialize(
        _with_sketch(texts, similarity, fine=True)
        .select("doc_id", "fingerprint", "needed", both_bands)
        .select(
            "doc_id",
            "keys",
            F.hash("fingerprint", "band").alias("sketch"),
            (F.size("keys") - F.col("needed")).alias("spare"),
        )
    )
    postings = sketches.select(
        "doc_id", "sketch", "spare", F.explode("keys").alias("key")
    )
    frequency_window = Window.partitionBy("doc_id", "sketch").orderBy(
        F.desc("members"), "key"
    )
    return (
        _filter_shared_buckets(postings, materialize)
        .withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") > F.col("spare"))
        .select("key", "doc_id")
    )


def _deduplicate_buckets(small_buckets: DataFrame) -> DataFrame:
    """Keep one bucket per distinct member set, since near-duplicates share dozens of buckets."""
    bucket_members = small_buckets.groupBy("key").agg(
        F.sort_array(F.collect_set("doc_id")).alias("ids")
    )
    distinct_buckets = bucket_members.groupBy("ids").agg(F.min("key").alias("key"))
    return distinct_buckets.select("key", F.explode("ids").alias("doc_id"))


def _assign_clusters(buckets: DataFrame, suspects: DataFrame) -> DataFrame:
    """Assign each candidate a cluster ID (`home`), the smallest ID in any of its buckets.

    The result also has the document's `size` and a `connected` flag initialized to false.
    """
    bucket_min_ids = checkpoint(
        buckets.groupBy("key").agg(F.min("doc_id").alias("leader"))
    )
    clusters = checkpoint(
        buckets.join(bucket_min_ids, "key")
        .unionByName(suspects.select("doc_id", "size"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.min("leader").alias("home"), F.sum("size").alias("size"))
        .where(F.col("home").isNotNull())
    )
    return clusters.withColumn("connected", F.lit(False))


def _mark_connected_clusters(
    clusters: DataFrame, suspects: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Mark members of large components as `connected` and set `home` to the component's root.

    A few anchor documents from each split cluster are replicated to all of its blocks, and each
    block is compared only with itself. This connects almost all members of a near-duplicate group.
    The remaining documents keep their original assignment.
    """
    split_clusters = checkpoint(
        _assign_blocks(clusters).where("divided").select("home", "doc_id", "block")
    )
    if split_clusters.isEmpty():
        return clusters
    anchor_slot = F.pmod(F.hash("doc_id"), F.lit(NUM_ANCHORS))
    anchors = split_clusters.groupBy("home", anchor_slot).agg(
        F.min("doc_id").alias("doc_id")
    )
    replicated_anchors = (
        split_clusters.select("home", "block")
        .distinct()
        .join(materialize_lookup(anchors), "home")
    )
    members = split_clusters.union(
        replicated_anchors.select(*split_clusters.columns)
    ).distinct()
    diagonal_tiles = _texts_by_tile(
        suspects, members.selectExpr("*", "block AS left", "block AS right")
    )
    components = connected_components(
        _find_tile_components(diagonal_tiles, similarity, all_links=False).drop("links")
    )
    large_components = (
        components.groupBy("root").count().where(F.col("count") >= BLOCK_DOCUMENTS)
    )
    return checkpoint(
        clusters.join(components.toDF("doc_id", "root").hint("merge"), "doc_id", "left")
        .withColumn("root", F.coalesce("root", "doc_id"))
        .join(materialize_lookup(large_components), "root", "left")
        .withColumn("connected", F.col("count").isNotNull())
        .selectExpr("doc_id", "if(connected, root, home) AS home", "size", "connected")
    )


def _assign_blocks(clusters: DataFrame) -> DataFrame:
    """Assign each document a `block`, splitting oversized clusters and flagging them `divided`."""
    block_fraction = F.greatest(
        F.col("size") / SHINGLES_PER_BLOCK, F.lit(1 / BLOCK_DOCUMENTS)
    )
    block_counts = clusters.groupBy("home", "connected").agg(
        F.ceil(F.sum(block_fraction)).alias("parts")
    )
    joined = clusters.join(
        materialize_lookup(block_counts.where("parts > 1")),
        ["home", "connected"],
        "left",
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    return joined.withColumns(
        {
            "block": F.xxhash64("home", "connected", salt),
            "divided": F.col("parts").isNotNull(),
        }
    ).drop("size", "parts")


def _build_tiles(
    suspects: DataFrame,
    buckets: DataFrame,
    clusters: DataFrame,
    materialize: Materializer,
) -> GroupedData:
    """Group texts by each pair of blocks that share a bucket and are not already connected."""
    blocks = materialize(_assign_blocks(clusters))
    bucket_blocks = (
        buckets.join(blocks, "doc_id")
        .select("key", "block", "home", "connected")
        .distinct()
    )
    block_pairs = _build_block_pairs(bucket_blocks).distinct()
    tile_blocks = block_pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    return _texts_by_tile(suspects, blocks.join(tile_blocks, "block"))


def _build_block_pairs(bucket_blocks: DataFrame) -> DataFrame:
    """Build the (`left`, `right`) pairs to compare from blocks that share a bucket `key`.

    Connected blocks are joined to the other cluster IDs first, so pairs within a connected cluster
    are never generated.
    """
    right_blocks = bucket_blocks.withColumnRenamed("block", "right")
    unconnected_pairs = (
        bucket_blocks.where("NOT connected")
        .selectExpr("key", "block AS left")
        .join(right_blocks, "key")
        .where("connected OR left <= right")
    )
    connected_blocks = right_blocks.where("connected")
    cross_cluster_pairs = (
        connected_blocks.selectExpr("key", "right AS left", "home AS left_home")
        .join(connected_blocks.select("key", "home").distinct(), "key")
        .where("left_home < home")
        .join(connected_blocks, ["key", "home"])
    )
    return unconnected_pairs.select("left", "right").union(
        cross_cluster_pairs.select("left", "right")
    )


def _texts_by_tile(suspects: DataFrame, members: DataFrame) -> GroupedData:
    """Join each `block` member to its text and group the rows by tile (`left`, `right`)."""
    side_exprs = "block = left AS is_left", "block = right AS is_right"
    return (
        suspects.select("doc_id", "copies", "text")
        .join(
            materialize_lookup(
                members.selectExpr("doc_id", "left", "right", *side_exprs)
            ),
            "doc_id",
        )
        .groupBy("left", "right")
    )


def _find_tile_components(
    tiles: GroupedData, similarity: SimilarityConfig, all_links: bool
) -> DataFrame:
    """Return each linked `node` with its tile-local `root` (smallest ID) and `links` count."""

    def find_local_components(tile: pa.Table) -> pa.Table:
        ids, copy_counts, find_matches = _compare_tile(tile, similarity)
        roots = ids.copy()
        link_counts = np.zeros(len(ids), np.int64)
        for probe, matches, _ in find_matches(None if all_links else roots):
            link_counts[probe] += copy_counts[matches].sum()
            link_counts[matches] += copy_counts[probe]
            roots_to_merge = np.append(roots[matches], roots[probe])
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge, kind="sort")] = (
                    roots_to_merge.min()
                )
        has_links = link_counts > 0
        return pa.table(
            {
                "node": ids[has_links],
                "root": roots[has_links],
                "links": link_counts[has_links],
            }
        )

    return tiles.applyInArrow(find_local_components, "node long, root long, links long")


def _compare_tile(
    tile: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, Callable]:
    """Return a tile's IDs, copy counts and a `similar_sets` partial that compares left to right."""
    sorted_tile = tile.sort_by("is_right")
    ids, copy_counts, is_left, is_right = (
        sorted_tile[name].to_numpy()
        for name in ("doc_id", "copies", "is_left", "is_right")
    )
    shingle_sets = similarity.sets(sorted_tile["text"].combine_chunks())
    return (
        ids,
        copy_counts,
        partial(
            similar_sets, shingle_sets, is_left.sum(), (~is_right).sum(), similarity
        ),
    )
