"""Streaming jobs that write trip-level records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.clock import month_of
from tripstrata.operators.joins import null_safe_join_condition, with_join_hint
from tripstrata.operators.quality import filter_valid_trips
from tripstrata.operators.refine import refine
from tripstrata.operators.unify import FILE, TRIP_KEY
from tripstrata.session import checkpoint
from tripstrata.sources.catalog import Table
from tripstrata.sources.lake import Lake
from tripstrata.streaming.arrivals import process_available_files

# Records that match on these columns are duplicates, regardless of their source files.
TRIP_DEDUP_KEY = ("service", *TRIP_KEY, "passenger_count", "total_amount")


def refine_trip_stream(lake: Lake, trips: DataFrame) -> Table:
    """Append each valid trip in the stream to the refined table `live_trips` exactly once.

    Spark's file sink records committed files in a metadata log, and readers see only those. Files
    written any other way would be invisible, so this table is separate from the batch table.
    """
    table = Table(lake.refined, "live_trips", FILE)
    refined = refine(trips)
    table.create(refined.dtypes)
    writer = refined.writeStream.format("parquet").partitionBy(*FILE)
    return process_available_files(
        lake, table, writer.option("path", table.folder.path)
    )


def deduplicate_trip_stream(lake: Lake, trips: DataFrame) -> Table:
    """Append valid trips to `distinct_trips`, skipping duplicates.

    Duplicates can arrive arbitrarily late, so streaming state would grow without bound. Batches are
    deduplicated against the table instead. Duplicates share a pickup month, so only the partitions
    a batch touches are read. A replayed batch matches its own rows, making replays idempotent.
    """
    table = Table(lake.refined, "distinct_trips", ["pickup_month"])
    valid_trips = filter_valid_trips(trips).select(
        *TRIP_DEDUP_KEY, month_of("pickup_ts").alias("pickup_month")
    )
    table.create(valid_trips.dtypes)
    writer = valid_trips.writeStream.foreachBatch(
        lambda batch, _: append_new_rows(table, batch)
    )
    return process_available_files(lake, table, writer)


def append_new_rows(table: Table, batch: DataFrame) -> None:
    """Append the distinct rows of `batch` that aren't already in `table`, using null-safe equality.

    Existing rows are first semi-joined with the batch. A small batch is broadcast, which avoids
    shuffling the much larger table. New rows are range-partitioned by pickup time, so each task
    writes to few months and a large month is spread across many tasks.
    """
    new_rows = batch.distinct()
    if table.partitions():
        incoming = checkpoint(new_rows).alias("arrived")
        condition = null_safe_join_condition("arrived", "stored", batch.columns)
        existing = table.read_partitions_of(incoming).alias("stored")
        matched = existing.join(
            with_join_hint(incoming, incoming.count()), condition, "left_semi"
        )
        new_rows = incoming.join(matched, condition, "left_anti")
    table.append(new_rows.repartitionByRange("pickup_ts", F.xxhash64(*batch.columns)))
