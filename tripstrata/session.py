"""Spark session configuration, checkpointing to shared storage and concurrent job submission."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def session_builder(app_name: str = "tripstrata") -> SparkSession.Builder:
    """Return a session builder tuned for these jobs. None of the settings affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data that all executors can access.

    It must be configured on a cluster. Only local sessions fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripstrata-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of strings and numbers without starting Python workers."""
    column_names = [field.split()[0] for field in schema.split(",")]
    payload = F.lit(json.dumps([dict(zip(column_names, row)) for row in rows]))
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(payload, f"array<struct<{schema}>>"))
    )


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item in a thread pool, so that small jobs don't leave the cluster idle.

    Results are returned in input order. The first error is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
