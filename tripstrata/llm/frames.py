"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.limits import MAX_BROADCAST_ROWS
from tripstrata.operators.joins import with_join_hint
from tripstrata.session import checkpoint
from tripstrata.sources.files import temporary_folder

Materializer = Callable[[DataFrame], DataFrame]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    If inlined in a higher-order array function, `value` would be re-evaluated for every element.
    """
    return F.transform(F.array(value), body)[0]


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key(*content_cols: str) -> Column:
    """Build a join key from `doc_id` and a hash of `content_cols`.

    Duplicate rows share a key. Rows with different content get different keys, even if their IDs
    are duplicated or null.
    """
    return F.struct(F.col("doc_id"), F.xxhash64(*content_cols).alias("content"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_annotations(
    documents: DataFrame,
    join_key: Column,
    doc_annotations: DataFrame,
    entry_count: Column,
    how: str = "left",
) -> tuple[DataFrame, str]:
    """Join annotations onto `documents` and return the result and the annotation column's name.

    `doc_annotations` must have a unique `row` column matching `join_key`, and a `facts` column.
    It is checkpointed, and its size is estimated by summing `entry_count`. If it is small enough
    to broadcast, no documents are shuffled. Otherwise, text is shuffled only if it is needed
    downstream, and an inner join first filters out most of the unmatched rows.
    """
    key_col = unique_column_name(documents, "row")
    annotation_col = unique_column_name(documents, "facts")
    checkpointed = checkpoint(doc_annotations.select("row", "facts"))
    keyed = documents.withColumn(key_col, join_key)
    total_entries = checkpointed.agg(F.sum(entry_count)).first()[0] or 0
    lookup = checkpointed.toDF(key_col, annotation_col)
    if how == "inner" and total_entries > MAX_BROADCAST_ROWS.of(documents.sparkSession):
        keyed = prefilter_by_bitmap(keyed, lookup, key_col)
    return (
        keyed.join(with_join_hint(lookup, total_entries), key_col, how).drop(key_col),
        annotation_col,
    )


def prefilter_by_bitmap(df: DataFrame, lookup: DataFrame, key_col: str) -> DataFrame:
    """Filter `df` to rows whose `key_col` may be in `lookup`, without shuffling `df`.

    Each lookup key sets one bit in a broadcast bitmap of up to `MAX_BROADCAST_ROWS` 64-bit words.
    There are no false negatives, but the false positive rate rises as the bitmap fills up.
    """
    word_index = F.pmod(
        F.xxhash64(key_col), F.lit(max(MAX_BROADCAST_ROWS.of(df.sparkSession), 1))
    )
    bit_mask = F.expr(f"shiftleft(1L, hash({key_col}))")
    index_col = unique_column_name(df, "place")
    bits_col = unique_column_name(df, "bits")
    bitmap = lookup.groupBy(word_index.alias(index_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    is_set = (word_index == F.col(index_col)) & (
        bit_mask.bitwiseAND(F.col(bits_col)) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, "left_semi")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes a DataFrame as Parquet in a shared temporary folder.

    The data is only available until the context exits. Parquet takes a fraction of the space of a
    checkpoint and supports column pruning.
    """
    with temporary_folder(spark) as folder:

        def materialize(df: DataFrame) -> DataFrame:
            path = (folder / uuid.uuid4().hex).path
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield materialize
