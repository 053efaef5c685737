"""Reconciliation of the lake's layers against each other and the landing files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.operators.conform import conform
from tripstrata.operators.quality import fails_validation
from tripstrata.operators.refine import RETAINED_FIELDS
from tripstrata.operators.unify import FILE, unify, union_all
from tripstrata.services import Service, resolve_services
from tripstrata.sources.lake import Lake
from tripstrata.sources.landing import Landing

_STATUS_SQL = """
    CASE WHEN landed_rows = 0 THEN 'not_landed'
         WHEN raw_rows = 0 THEN 'not_extracted'
         WHEN raw_rows != landed_rows OR raw_sum != landed_sum THEN 'raw_outdated'
         WHEN raw_kept = 0 AND refined_rows > 0 THEN 'unusable_file'
         WHEN refined_rows != raw_kept OR refined_kept_sum != raw_kept_sum THEN 'refined_outdated'
         ELSE 'in_step' END
"""


def reconcile(
    lake: Lake, landing: Landing, services: Iterable[str | Service]
) -> DataFrame:
    """Return each layer's row count per service and month, with a `status` for the first mismatch.

    'not_extracted' and 'raw_outdated' require running the extract; 'refined_outdated' requires
    running the transform. No job can fix 'not_landed' (the lake has a month whose source file is
    missing) or 'unusable_file' (the file has no valid trips, so earlier ones stay published).
    Otherwise the status is 'in_step'. Layers are compared by row counts and checksums of all
    shared fields, which also detects modified values without shuffling individual rows.
    """
    resolved_services = resolve_services(services)
    layers = []
    for service in resolved_services:
        landed = [("landed", conform(df, service)) for df in landing.read(service)]
        for name, df in [*landed, ("raw", lake.raw.read(service))]:
            declared_cols = (
                (F.col(field) if field in df.columns else F.lit(None)).try_cast(dtype)
                for field, dtype in service.fields.items()
            )
            layers.append(
                (
                    name,
                    unify(df.withColumn("whole", _checksum(*declared_cols)), service),
                )
            )
    if lake.trips.attach():
        refined = lake.trips.read().where(
            F.col("service").isin([svc.name for svc in resolved_services])
        )
        layers.append(("refined", refined.withColumn("whole", F.lit(0))))
    metric_cols = (
        "whole",
        _checksum(*map(F.col, RETAINED_FIELDS)).alias("part"),
        (~fails_validation()).alias("is_kept"),
    )
    return (
        union_all(
            df.select(*FILE, F.lit(name).alias("layer"), *metric_cols)
            for name, df in layers
        )
        .groupBy(*FILE)
        .pivot("layer", ["landed", "raw", "refined"])
        .agg(
            F.expr("count(*) AS rows"),
            F.expr("sum(whole) AS sum"),
            F.expr("count_if(is_kept) AS kept"),
            F.expr("sum(IF(is_kept, part, 0)) AS kept_sum"),
        )
        .fillna(0)
        .selectExpr(
            *FILE,
            "landed_rows",
            "raw_rows",
            "raw_rows - raw_kept AS rejected_rows",
            "refined_rows",
            f"{_STATUS_SQL} AS status",
        )
    )


def _checksum(*cols: Column) -> Column:
    """Return a 24-bit row checksum whose sum cannot overflow below 10^12 rows.

    Null flags are hashed too, because Spark's hash skips null inputs.
    """
    return F.shiftright(F.xxhash64(*cols, *(col.isNull() for col in cols)), 40)
