"""Rebalance a sharded corpus to new capacities while minimizing data movement.

A shard is a list of Parquet files. A minimum-cost flow over the shard sizes determines how many
bytes move between each pair. Transfers take contiguous row ranges from the end of a shard, so most
files are untouched. The rest are rewritten by the tasks that read them, without shuffling text.
Existing files are never modified, and the manifest for the new layout is written last.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripstrata.llm.frames import text_or_empty
from tripstrata.llm.transport import solve_min_cost_flow
from tripstrata.operators.joins import materialize_lookup, with_join_hint
from tripstrata.operators.ordered import with_running_totals
from tripstrata.sources.files import Folder

_MANIFEST = "manifest.json"
_SHARD_PATH_REGEX = re.compile(r"/shard=(\d+)/[^/]+$")


class ShardFile(NamedTuple):
    path: str
    shard: int
    rows: int
    size: int


class Transfer(NamedTuple):
    origin: int
    destination: int
    size: int


def document_size() -> Column:
    """Return the text's size in UTF-8 bytes (zero for null), plus one terminator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def bytes_moved(origin: int, destination: int) -> int:
    """Return a uniform per-byte transfer cost: 1 between different shards, otherwise 0."""
    return int(origin != destination)


@dataclass(frozen=True)
class Shards:
    """A sharded corpus, represented by its non-empty files in their order within each shard."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def measure(cls, spark: SparkSession, path: str) -> Shards:
        """Compute the shard layout of the Parquet table at `path`.

        Shards are its `shard=<n>` partitions, or else its individual files. One row per file is
        collected to the driver. Existing `shard` and `slot` columns are replaced.
        """
        df = spark.read.parquet(path)
        file_stats = (
            _with_file_location(df)
            .groupBy("path")
            .agg(F.count("*"), F.sum("size"))
            .collect()
        )
        files = [
            ShardFile(
                file,
                int(match[1]) if (match := _SHARD_PATH_REGEX.search(file)) else i,
                *stats,
            )
            for i, (file, *stats) in enumerate(sorted(file_stats))
        ]
        return cls(spark, df.drop("shard", "slot").schema, files)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Shards:
        """Load the layout from the manifest that `reshard` wrote to `path`."""
        manifest_json = Folder(spark, str(path)).note(_MANIFEST)
        if manifest_json is None:
            raise FileNotFoundError(f"no resharding into {path} has finished")
        manifest = json.loads(manifest_json)
        files = [ShardFile(*entry) for entry in manifest["files"]]
        return cls(spark, StructType.fromJson(manifest["schema"]), files)

    def sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty shard."""
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return dict(sorted(sizes.items()))

    def equal_capacities(self, num_shards: int) -> list[int]:
        """Return capacities that split the total corpus size evenly across `num_shards` shards."""
        base_size, remainder = divmod(sum(self.sizes().values()), num_shards)
        return [base_size + (shard < remainder) for shard in range(num_shards)]

    def read(self) -> DataFrame:
        """Read all rows with their `shard` and a gapless, 0-based `slot` in it, without sorting."""
        row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.path, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        offsets_df = self._lookup(
            file_offsets, "path string, shard int, first_slot long"
        )
        joined_df = self._scan(self.files).join(offsets_df, "path")
        return joined_df.selectExpr("document.*", "shard", "first_slot + row AS slot")

    def plan(
        self, capacities: Sequence[int], cost: Callable[[int, int], int] = bytes_moved
    ) -> list[Transfer]:
        """Compute the minimum-cost transfers that leave shard n with at most `capacities[n]` bytes.

        `cost` gives the per-byte cost from an old shard to a new one, e.g. higher across racks.
        It is evaluated for every pair, which scales to a few million pairs.
        """
        sizes = self.sizes()
        costs = np.array(
            [[cost(src, dst) for dst in range(len(capacities))] for src in sizes]
        )
        cost_matrix = costs.reshape(len(sizes), len(capacities))
        return [
            Transfer(src, dst, size)
            for src, flows in zip(
                sizes,
                solve_min_cost_flow(list(sizes.values()), capacities, cost_matrix),
            )
            for dst, size in enumerate(flows.tolist())
            if size and src != dst
        ]

    def reshard(
        self,
        capacities: Sequence[int],
        path: str,
        cost: Callable[[int, int], int] = bytes_moved,
    ) -> Shards:
        """Execute the `plan`, writing the new files and the manifest under `path`.

        Documents are never split. Each is assigned by its midpoint, so a range boundary may be off
        by half a document. Rows are identified by position rather than ID, so duplicate rows and
        identical texts may end up in different shards. A failed run can be retried; rerunning a
        completed one raises `FileExistsError`.
        """
        output_dir = Folder(self.spark, str(path))
        if (output_dir / _MANIFEST).exists():
            raise FileExistsError(f"{path} already holds a layout")
        files, splits = self._divide(self.plan(capacities, cost))
        if splits:
            rewrite_dir = output_dir / f"files-{uuid.uuid4().hex}"
            self._rewrite(sorted(set(self.files) - set(files)), splits, rewrite_dir)
            files += Shards.measure(self.spark, rewrite_dir.path).files
        output_dir.mark(
            _MANIFEST, json.dumps({"schema": self.schema.jsonValue(), "files": files})
        )
        return Shards(self.spark, self.schema, files)

    def _divide(
        self, transfers: Sequence[Transfer]
    ) -> tuple[list[ShardFile], list[tuple]]:
        """Return the unchanged files and (path, new shard, start, end) byte splits of the rest."""
        blocks = {shard: [[shard, size]] for shard, size in self.sizes().items()}
        for origin, destination, size in transfers:
            blocks[origin][0][1] -= size
            blocks[origin].append([destination, size])
        unchanged_files = []
        splits = []
        byte_offsets = Counter()
        for file in self.files:
            file_splits, end = [], -byte_offsets[file.shard]
            for shard, size in blocks[file.shard]:
                start, end = end, end + size
                if max(start, 0) < min(end, file.size):
                    file_splits.append((file.path, shard, start, end))
            byte_offsets[file.shard] += file.size
            if [shard for _, shard, _, _ in file_splits] == [file.shard]:
                unchanged_files.append(file)
            else:
                splits += file_splits
        return unchanged_files, splits

    def _rewrite(
        self, files: Sequence[ShardFile], splits: Sequence[tuple], output_dir: Folder
    ) -> None:
        """Convert byte ranges to row ranges using only document sizes, then copy the rows."""
        sizes_df = self._scan(files).select("path", "row", "size")
        midpoint = F.expr("size_so_far - (size + 1) DIV 2")
        row_ranges_df = (
            with_running_totals(sizes_df, ["path"], "row", ["size"])
            .join(
                self._lookup(splits, "path string, shard int, start long, end long"),
                "path",
            )
            .where((F.col("start") <= midpoint) & (midpoint < F.col("end")))
            .groupBy("path", "shard")
            .agg(F.min("row").alias("first"), F.max("row").alias("last"))
        )
        joined_df = self._scan(files).join(materialize_lookup(row_ranges_df), "path")
        resharded_df = joined_df.where("row BETWEEN first AND last").select(
            "document.*", "shard"
        )
        resharded_df.write.partitionBy("shard").parquet(output_dir.path)

    def _scan(self, files: Sequence[ShardFile]) -> DataFrame:
        # Spark reports files as URLs but treats input paths as globs, so decode and escape them.
        paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.path)) for file in files
        )
        return _with_file_location(self.spark.read.schema(self.schema).parquet(*paths))

    def _lookup(self, rows: Sequence[tuple], schema_ddl: str) -> DataFrame:
        schema = StructType.fromDDL(schema_ddl)
        columns = {
            name: [row[i] for row in rows] for i, name in enumerate(schema.names)
        }
        return with_join_hint(
            self.spark.createDataFrame(pa.table(columns), schema), len(rows)
        )


def _with_file_location(df: DataFrame) -> DataFrame:
    """Wrap each row in a `document` struct and add its `size`, file `path` and `row` index."""
    metadata = df.metadataColumn("_metadata")
    return df.select(
        F.struct("*").alias("document"),
        document_size().alias("size"),
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("row"),
    )
