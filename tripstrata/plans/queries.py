"""Queries that run the batch jobs on the tables in a data folder.

Each query populates its own scratch lake and returns the results read back from it.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.audits.layers import reconcile
from tripstrata.functions.clock import from_micros, month_label, month_of
from tripstrata.months import month_range
from tripstrata.operators import indicators
from tripstrata.operators.conform import conform, conform_with_bad_fields
from tripstrata.operators.deliveries import count_deliveries
from tripstrata.operators.unify import FILE, TRIP_KEY, union_all
from tripstrata.plans import corrections
from tripstrata.plans.extract import extract_months, run_extract
from tripstrata.plans.load import (
    load_selected_deliveries,
    load_months,
    roll_back,
    run_load,
    run_reload,
)
from tripstrata.plans.queue import load_log_table, run_queue
from tripstrata.plans.review import review_log_table, run_review
from tripstrata.plans.setup import create_tables, run_setup
from tripstrata.plans.transform import (
    QUARANTINE_COLUMNS,
    run_transform,
    write_quarantine,
    write_refined,
)
from tripstrata.plans.trusted import refresh_trusted, run_trusted
from tripstrata.services import GREEN, SERVICES, YELLOW
from tripstrata.session import checkpoint, create_literal_df
from tripstrata.sources.catalog import SESSION_CATALOG
from tripstrata.sources.comments import DescriptionTable
from tripstrata.sources.data_folder import (
    read_latest_updates,
    read_table,
    read_trips,
    read_updates,
    table_path,
)
from tripstrata.sources.lake import Lake
from tripstrata.sources.landing import (
    Delivery,
    FirstDeliveries,
    LaterDeliveries,
    NewestDeliveries,
)
from tripstrata.sources.raw import FOLDER_NAME_EXPR

# The range that the scheduled job loads: January through May 2023.
SCHEDULED_RANGE = ("01/01/2023", "01/05/2023")

RETAINED_VERSIONS = 3


def setup_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun setup on a loaded lake and return row counts per layer to show that data is preserved."""
    lake = Lake.scratch(spark)
    run_setup(lake)
    _load_raw_and_refined(lake, data_dir)
    run_trusted(lake)
    run_setup(lake)
    layers = [
        ("raw", "folder", lake.raw.read_trips(SERVICES)),
        ("refined", "database", lake.trips.read()),
        ("trusted", "database", lake.monthly_mean_amount.read()),
    ]
    return union_all(
        df.selectExpr(
            f"'{layer}' AS layer", f"'{kind}' AS kind", "count(*) AS row_count"
        )
        for layer, kind, df in layers
    )


def extract_raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the scheduled range into the raw layer and summarise each folder."""
    lake = Lake.scratch(spark)
    run_extract(lake, FirstDeliveries(spark, data_dir), *SCHEDULED_RANGE, SERVICES)
    return (
        lake.raw.read_trips(SERVICES)
        .withColumn("folder", F.expr(FOLDER_NAME_EXPR))
        .groupBy("folder", *FILE)
        .agg(
            F.count("*").alias("row_count"),
            F.count("passenger_count").alias("passenger_values"),
            F.sum("total_amount").alias("amount_sum"),
            F.min("pickup_ts").alias("first_pickup"),
            F.max("pickup_ts").alias("last_pickup"),
        )
    )


def refine_trips_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all raw months of both services and load them into the documented refined table."""
    lake = _create_documented_lake(spark, data_dir)
    _load_raw_and_refined(lake, data_dir)
    return lake.trips.read()


def trusted_monthly_mean_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean trip amount per pickup month and service."""
    return _create_published_lake(spark, data_dir).monthly_mean_amount.read()


def trusted_hourly_mean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mean number of passengers per hour of day."""
    return _create_published_lake(spark, data_dir).hourly_mean_passengers.read()


def landed_to_trusted_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled job end to end and return the union of both indicator tables."""
    lake = _create_documented_lake(spark, data_dir)
    run_load(lake, FirstDeliveries(spark, data_dir), *SCHEDULED_RANGE, SERVICES)
    return indicators.union_indicators(
        lake.monthly_mean_amount.read(), lake.hourly_mean_passengers.read()
    )


def yellow_mean_amount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean total amount of yellow trips for each month from January to May 2023."""
    lake = Lake.scratch(spark)
    write_refined(lake, read_trips(spark, data_dir))
    return indicators.mean_amount_by_month(
        lake.trips.read(), YELLOW.name, "2023-01", "2023-05"
    )


def may_passengers_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean passengers and trip count by hour of day in May 2023, across all services."""
    lake = Lake.scratch(spark)
    write_refined(lake, read_trips(spark, data_dir))
    return indicators.passengers_by_hour(lake.trips.read(), "2023-05")


def reload_updated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only redelivered or late-arriving yellow months and return all partition totals."""
    lake = Lake.scratch(spark)
    _load_raw_and_refined(lake, data_dir)
    run_reload(lake, LaterDeliveries(spark, data_dir), YELLOW)
    return _partition_totals(
        lake.trips.read(), F.sum("passenger_count").alias("passenger_sum")
    )


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scheduled range, then reconcile against the latest files to find stale months."""
    lake = Lake.scratch(spark)
    run_extract(lake, FirstDeliveries(spark, data_dir), *SCHEDULED_RANGE, SERVICES)
    run_transform(lake, SERVICES)
    return reconcile(lake, NewestDeliveries(spark, data_dir), SERVICES)


def refine_service_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform green, yellow and green again, and return the partition totals after each run."""
    lake = Lake.scratch(spark)
    extract_months(lake, FirstDeliveries(spark, data_dir), SERVICES)
    snapshots = []
    for run_no, service in enumerate([GREEN, YELLOW, GREEN], start=1):
        run_transform(lake, [service])
        totals_df = checkpoint(_partition_totals(lake.trips.read()))
        snapshots.append(totals_df.selectExpr(f"{run_no} AS run_no", "*"))
    return union_all(snapshots)


def backfill_across_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill overlapping, cross-year and single-month ranges and return row counts per month."""
    lake = Lake.scratch(spark)
    for date_start, date_end, services in [
        (*SCHEDULED_RANGE, SERVICES),
        ("15/12/2022", "01/02/2023", SERVICES),
        ("01/06/2023", "01/06/2023", [YELLOW]),
    ]:
        run_extract(
            lake, FirstDeliveries(spark, data_dir), date_start, date_end, services
        )
        run_transform(lake, services, month_range(date_start, date_end))
    raw_df = (
        lake.raw.read_trips(SERVICES).groupBy(*FILE).agg(F.count("*").alias("raw_rows"))
    )
    refined_df = (
        lake.trips.read().groupBy(*FILE).agg(F.count("*").alias("refined_rows"))
    )
    return raw_df.join(refined_df, list(FILE), "left").fillna(0, "refined_rows")


def refresh_trusted_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published monthly means before and after reloading the later yellow deliveries."""
    lake = Lake.scratch(spark)
    write_refined(lake, read_trips(spark, data_dir))
    refresh_trusted(lake)
    old_df = checkpoint(
        lake.monthly_mean_amount.read().withColumnRenamed("mean_amount", "old_mean")
    )
    write_refined(lake, read_latest_updates(spark, data_dir, YELLOW))
    refresh_trusted(lake)
    new_df = lake.monthly_mean_amount.read().withColumnRenamed(
        "mean_amount", "new_mean"
    )
    return old_df.join(new_df, ["month_start", "service"], "full")


def evolve_refined_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `district_fee` to the refined table by schema evolution, then write green without it."""
    lake = Lake.scratch(spark)
    write_refined(lake, read_trips(spark, data_dir))
    with_fee_df = read_latest_updates(
        spark, data_dir, YELLOW.with_fields(district_fee="double")
    )
    write_refined(lake, with_fee_df, extra_columns=["district_fee"])
    write_refined(lake, read_trips(spark, data_dir, [GREEN]))
    return (
        lake.trips.read()
        .groupBy(*FILE)
        .agg(
            F.count("*").alias("trips"),
            F.count("district_fee").alias("fee_values"),
            F.sum("district_fee").alias("fee_sum"),
        )
    )


def upsert_corrected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the later yellow deliveries into the initial load by trip key."""
    lake = Lake.scratch(spark)
    corrections.store_first_deliveries(lake, read_trips(spark, data_dir, [YELLOW]))
    corrections.merge_deliveries(lake, read_updates(spark, data_dir, YELLOW))
    merged_df = corrections.corrected_trips_table(lake).read()
    return merged_df.select(
        month_label("month_start").alias("file_month"),
        *TRIP_KEY,
        "passenger_count",
        "total_amount",
        "delivered_at",
    )


def read_during_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refined partition totals that readers see before, during and after a reload.

    Readers use a separate catalog entry. All new files are already written when the `during` read
    is opened. The three queries execute only after the reload completes, and each still sees a
    consistent snapshot.
    """
    lake = Lake.scratch(spark, versioned=True)
    write_refined(lake, read_trips(spark, data_dir))
    reader_table = Lake.scratch(spark, lake.folder.path).trips
    snapshots = {"before": reader_table.read()}
    with lake.one_version() as staging_lake:
        run_reload(staging_lake, LaterDeliveries(spark, data_dir), YELLOW)
        snapshots["during"] = reader_table.read()
    snapshots["after"] = reader_table.read()
    return union_all(
        _partition_totals(df).selectExpr(f"'{phase}' AS opened", "*")
        for phase, df in snapshots.items()
    )


def roll_back_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the later yellow and then the later green deliveries, and roll back the yellow reload.

    The rollback rewrites no trip data, and the green reload remains in effect.
    """
    lake = Lake.scratch(spark, versioned=True)
    landing = LaterDeliveries(spark, data_dir)
    write_refined(lake, read_trips(spark, data_dir))
    run_reload(lake, landing, YELLOW)
    _, *yellow_versions = lake.history.versions()
    run_reload(lake, landing, GREEN)
    for version in yellow_versions:
        roll_back(lake, version)
    return _partition_totals(lake.trips.read())


def expire_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload yellow in arrival order, retain three versions and return each delivery's state."""
    lake = Lake.scratch(spark, versioned=True)
    _load_raw_and_refined(lake, data_dir)
    table, micros_by_version = lake.history, {}
    usable_df = count_deliveries(read_updates(spark, data_dir, YELLOW)).where(
        "kept_trips > 0"
    )
    sorted_rows = (
        usable_df.orderBy("delivered_at").select(*Delivery.columns()).collect()
    )
    for micros, deliveries in groupby(
        map(Delivery._make, sorted_rows), lambda d: d.micros
    ):
        load_selected_deliveries(lake, data_dir, list(deliveries), [YELLOW])
        micros_by_version[str(table.newest())] = micros

    def count_stored_trips(alias: str) -> DataFrame:
        return (
            table.stored.read().groupBy("version", *FILE).agg(F.count("*").alias(alias))
        )

    before_df = checkpoint(count_stored_trips("trips"))
    states = dict.fromkeys(table.stored.stored_partitions(), "expired")
    table.expire(RETAINED_VERSIONS)
    for version in table.versions():
        state = "current" if version == table.newest() else "retained"
        states |= dict.fromkeys(table.partitions_in(version), state)
    states_df = create_literal_df(
        spark,
        [
            (int(v), *key, micros_by_version.get(v), state)
            for (v, *key), state in states.items()
        ],
        "version int, service string, month_start date, micros bigint, state string",
    )
    return (
        states_df.join(before_df, ["version", *FILE])
        .join(count_stored_trips("stored_trips"), ["version", *FILE], "left")
        .withColumn("delivered_at", from_micros(F.col("micros")))
        .select(*FILE, "delivered_at", "trips", "state", "stored_trips")
        .fillna(0, "stored_trips")
    )


def run_queued_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all load requests through the three layers and return the load log."""
    lake = Lake.scratch(spark)
    run_queue(lake, read_table(spark, data_dir, "load_requests"), data_dir)
    return load_log_table(lake).read()


def hold_back_short_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the later deliveries that are complete, hold the rest and return the review log."""
    lake = Lake.scratch(spark)
    _load_raw_and_refined(lake, data_dir)
    run_review(lake, data_dir)
    return review_log_table(lake).read()


def load_into_named_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all files into `prod` and the scheduled range into `dev`, and summarise each by month.

    Set `spark.tripstrata.<environment>.catalog` to use a catalog other than the session catalog.
    """
    lakes = {}
    for environment, months in {
        "prod": None,
        "dev": month_range(*SCHEDULED_RANGE),
    }.items():
        catalog = spark.conf.get(
            f"spark.tripstrata.{environment}.catalog", SESSION_CATALOG
        )
        lakes[environment] = Lake.scratch(spark, catalog=catalog)
        load_months(
            lakes[environment], FirstDeliveries(spark, data_dir), SERVICES, months
        )
    return union_all(
        lake.trips.read()
        .groupBy("service", month_of("pickup_ts").alias("month_start"))
        .agg(F.count("*").alias("trips"))
        .join(lake.monthly_mean_amount.read(), list(FILE), "full")
        .select(F.lit(environment).alias("environment"), "*")
        for environment, lake in lakes.items()
    )


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that fail the quality filter, each with all its rejection reasons."""
    lake = Lake.scratch(spark)
    write_quarantine(lake, read_trips(spark, data_dir))
    return lake.quarantine.read().select(*QUARANTINE_COLUMNS)


def document_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog comments of the three published tables after they are overwritten."""
    lake = _create_documented_lake(spark, data_dir)
    create_tables(lake)
    run_trusted(lake)
    comments = {
        table.name if column is None else f"{table.name}.{column}": text
        for table in (lake.trips, lake.monthly_mean_amount, lake.hourly_mean_passengers)
        for column, text in table.comments().items()
    }
    return create_literal_df(spark, comments.items(), "object string, comment string")


def conform_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the later yellow deliveries, which have schema drift, to the declared schema."""
    return conform(
        read_table(spark, data_dir, "yellow_updates"), YELLOW, keep=["delivered_at"]
    )


def conform_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the green text export to the declared schema, listing each row's unparseable fields."""
    return conform_with_bad_fields(read_table(spark, data_dir, "green_updates"), GREEN)


def unify_service_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both services' raw rows in one wide schema, with column names close to the source's."""
    return read_trips(spark, data_dir).withColumnsRenamed(
        {
            "vendor_id": "vendorid",
            "pickup_ts": "pickup_datetime",
            "dropoff_ts": "dropoff_datetime",
        }
    )


def _create_documented_lake(spark: SparkSession, data_dir: str) -> Lake:
    descriptions = DescriptionTable.read(spark, table_path(data_dir, "table_docs"))
    return Lake.scratch(spark, descriptions=descriptions)


def _create_published_lake(spark: SparkSession, data_dir: str) -> Lake:
    lake = _create_documented_lake(spark, data_dir)
    write_refined(lake, read_trips(spark, data_dir))
    run_trusted(lake)
    return lake


def _load_raw_and_refined(lake: Lake, data_dir: str) -> None:
    extract_months(lake, FirstDeliveries(lake.spark, data_dir), SERVICES)
    run_transform(lake, SERVICES)


def _partition_totals(refined_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return refined_df.groupBy(*FILE).agg(
        F.count("*").alias("trips"),
        *extra_aggs,
        F.sum("total_amount").alias("amount_sum"),
    )
