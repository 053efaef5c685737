"""Size thresholds that select an execution strategy. They do not affect results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigurableLimit:
    """An integer limit that can be overridden in the Spark config."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum row count for broadcasting a derived table. Such tables have a few fixed-width columns,
# so this many rows use about 100 MB of memory.
MAX_BROADCAST_ROWS = ConfigurableLimit("spark.tripstrata.maxBroadcastRows", 1_000_000)

# Maximum rows for processing a group as a single window partition. Larger groups are split.
MAX_GROUP_ROWS = ConfigurableLimit("spark.tripstrata.maxGroupRows", 50_000)

# Approximate maximum rows per task when full trip records are shuffled by key. Sorting this many
# takes about 150 MB.
MAX_TASK_ROWS = ConfigurableLimit("spark.tripstrata.maxTaskRows", 500_000)
