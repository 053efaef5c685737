"""File stream sources, and a helper that runs a stream over all available files."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripstrata.operators.unify import union_all
from tripstrata.services import Service
from tripstrata.sources.catalog import Table
from tripstrata.sources.data_folder import to_trip_schema
from tripstrata.sources.lake import Lake

# A backlog is split into micro-batches of this size to limit reprocessing after a failure.
BATCH_BYTES = 256 * 2**30


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet stream from `path`, which may be a folder or a single file."""
    escaped = re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", str(path).rstrip("/"))
    parent, slash, name = escaped.rpartition("/")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # Spark can stream a single file only if the path is a glob pattern.
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def read_trip_stream(
    spark: SparkSession, paths: Mapping[Service, str], batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Union the services' trip streams. Files must contain `file_month` and the service fields."""

    def read_service_stream(service: Service) -> DataFrame:
        schema = f"file_month string, {service.schema}"
        return to_trip_schema(
            read_file_stream(spark, paths[service], schema, batch_bytes), service
        )

    return union_all(map(read_service_stream, paths))


def process_available_files(
    lake: Lake, table: Table, writer: DataStreamWriter
) -> Table:
    """Run the streaming query that writes to `table` over all files new since its checkpoint."""
    table.refresh()
    checkpoint = lake.progress / "streams" / table.name
    query = (
        writer.option("checkpointLocation", checkpoint.path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    table.spark.catalog.refreshTable(table.full_name)
    return table
