"""The compaction job: merge the small files produced by many small writes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.session import checkpoint
from tripstrata.sources.catalog import Table

SMALL_FILE_BYTES = 8 * 2**20
LARGE_FILE_BYTES = 128 * 2**20


def compact(table: Table, small_file_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Rewrite partitions that have multiple files averaging less than `small_file_bytes`.

    Rows are repartitioned into equal-sized ranges, so a large partition is spread across tasks.
    Returns the rewritten partitions with their `files` and `bytes` before compaction. As with any
    overwrite, no other job may write to these partitions concurrently.
    """
    if not isinstance(table, Table) or not table.partition_by or table.is_stream_sink():
        raise ValueError(
            f"{table.full_name} has no partitions that can be replaced in place"
        )
    fragmented_df = checkpoint(
        table.files()
        .groupBy(*table.partition_by)
        .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        .where(F.col("files") > F.ceil(F.col("bytes") / small_file_bytes))
    )
    (total_bytes,) = fragmented_df.agg(F.sum("bytes")).first()
    if total_bytes:
        bytes_per_core = total_bytes / table.spark.sparkContext.defaultParallelism
        target_file_bytes = max(
            min(bytes_per_core, LARGE_FILE_BYTES), 2 * small_file_bytes
        )
        # Break ties by source file and row index so that duplicates can be split across ranges.
        tiebreaker = F.xxhash64("_metadata.file_name", "_metadata.row_index")
        repartitioned_df = table.read_partitions_of(fragmented_df).repartitionByRange(
            math.ceil(total_bytes / target_file_bytes),
            *table.partition_by,
            *table.sort_by,
            tiebreaker,
        )
        table.overwrite(repartitioned_df)
    return fragmented_df
