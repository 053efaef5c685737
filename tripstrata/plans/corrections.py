"""A raw table that applies later deliveries as upserts instead of full replacements.

A reload assumes the new file is complete. An upsert only updates and inserts trips, so a truncated
file does not delete any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.deliveries import merge_by_key
from tripstrata.operators.unify import FILE, TRIP_KEY
from tripstrata.sources.catalog import Table
from tripstrata.sources.lake import Lake
from tripstrata.sources.managed import resolve_table


def corrected_trips_table(lake: Lake) -> Table:
    """Return the table of unfiltered trips, where `delivered_at` is null for the first delivery."""
    return resolve_table(lake.refined, "corrected_trips", FILE)


def store_first_deliveries(lake: Lake, trips_df: DataFrame) -> None:
    """Write `trips_df` as the initial load, overwriting the months it contains."""
    null_timestamp = F.lit(None).cast("timestamp_ntz")
    corrected_trips_table(lake).overwrite(
        trips_df.withColumn("delivered_at", null_timestamp)
    )


def merge_deliveries(lake: Lake, updates_df: DataFrame) -> None:
    """Upsert trips into the table, keeping the rows of the latest delivery for each trip key.

    Only the months present in `updates_df` are read and rewritten.
    """
    table = corrected_trips_table(lake)
    existing_df = table.read_partitions_of(updates_df)
    table.overwrite(merge_by_key(existing_df, updates_df, [*FILE, *TRIP_KEY]))
