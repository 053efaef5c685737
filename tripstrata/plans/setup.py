"""The setup job."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripstrata.operators import indicators
from tripstrata.operators.refine import refine
from tripstrata.operators.unify import TRIP_FIELDS
from tripstrata.sources.lake import Lake


def run_setup(lake: Lake) -> None:
    """Create the raw folder and both databases if they do not exist, preserving existing data."""
    lake.raw.folder.create()
    lake.refined.create()
    lake.trusted.create()


def create_tables(lake: Lake) -> None:
    """Create the three published tables with their comments, if absent. Requires no input data."""
    null_columns = (
        F.lit(None).cast(dtype).alias(name) for name, dtype in TRIP_FIELDS.items()
    )
    empty_df = refine(lake.spark.range(0).select(*null_columns))
    lake.trips.overwrite(empty_df)
    lake.monthly_mean_amount.create(indicators.monthly_mean_amount(empty_df).dtypes)
    lake.hourly_mean_passengers.create(
        indicators.hourly_mean_passengers(empty_df).dtypes
    )
