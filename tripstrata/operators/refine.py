"""Transform trips into rows of the refined table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripstrata.functions.names import quoted
from tripstrata.operators.quality import filter_valid_trips
from tripstrata.operators.unify import FILE

RETAINED_FIELDS = (
    "vendor_id",
    "passenger_count",
    "total_amount",
    "pickup_ts",
    "dropoff_ts",
)
_TIME_PART_COLUMNS = {
    "pickup_hour": "hour(pickup_ts)",
    "pickup_minute": "minute(pickup_ts)",
    "dropoff_hour": "hour(dropoff_ts)",
    "dropoff_minute": "minute(dropoff_ts)",
}
REFINED_COLUMNS = (*RETAINED_FIELDS, *_TIME_PART_COLUMNS, *FILE)


def refine(trips: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select the indicator inputs from valid trips and add the hour and minute of both timestamps.

    `month_start` remains the source file's month, even if the pickup falls in a different month.
    Supports both batch and streaming DataFrames.
    """
    derived_exprs = (f"{sql} AS {name}" for name, sql in _TIME_PART_COLUMNS.items())
    return filter_valid_trips(trips).selectExpr(
        *RETAINED_FIELDS, *derived_exprs, *map(quoted, extra_columns), *FILE
    )
