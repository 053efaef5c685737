"""Enrich trips with zone attributes, preserving trips with a null or unmatched location ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_zone(
    df: DataFrame, zones_df: DataFrame, location_col: str, prefix: str
) -> DataFrame:
    """Add `<prefix>_name`, `<prefix>_district` and `<prefix>_airport`, joining on `location_col`.

    Unmatched rows get a null name, the district 'unknown' and a false airport flag. Spark
    broadcasts the zone lookup table as long as its files are small enough.
    """
    lookup_df = zones_df.selectExpr(
        f"location_id AS {location_col}", "zone_name", "district", "zone_kind"
    )
    return df.join(lookup_df, location_col, "left").select(
        *df.columns,
        F.expr(f"zone_name AS {prefix}_name"),
        F.expr(f"coalesce(district, 'unknown') AS {prefix}_district"),
        F.expr(f"zone_kind <=> 'airport' AS {prefix}_airport"),
    )


def with_both_zones(df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Add pickup zone columns prefixed with `from` and drop-off zone columns prefixed with `to`."""
    return with_zone(
        with_zone(df, zones_df, "pulocationid", "from"), zones_df, "dolocationid", "to"
    )
