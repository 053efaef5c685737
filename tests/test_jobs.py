"""Integration tests for the jobs that load monthly landing files into each lake layer."""

from dataclasses import replace
from datetime import date, datetime
from itertools import permutations

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.compare import (
    assert_rows_equal,
    find_changed_folders,
    list_data_files,
    local_path,
)
from tests.made_up import (
    DESCRIPTION_FIELDS,
    make_df,
    write_landing_files,
    make_trip,
    make_trips_df,
    write_data_folder,
    write_file,
)
from tripstrata.audits.layers import reconcile
from tripstrata.operators import indicators
from tripstrata.plans import corrections, load
from tripstrata.plans.compaction import compact
from tripstrata.plans.extract import ExtractResult, extract_months, run_extract
from tripstrata.plans.load import run_load, run_reload
from tripstrata.plans.queries import document_tables
from tripstrata.plans.setup import run_setup
from tripstrata.plans.transform import run_quarantine, run_transform, write_refined
from tripstrata.plans.trusted import refresh_trusted, run_trusted
from tripstrata.services import GREEN, SERVICES, YELLOW, Service
from tripstrata.sources.landing import FirstDeliveries, MonthlyFiles
from tripstrata.sources.raw import RawLayer

DECEMBER = date(2022, 12, 1)
JANUARY = date(2023, 1, 1)
FEBRUARY = date(2023, 2, 1)
DATE_RANGE = ("15/12/2022", "01/02/2023")
TRIPS = [
    make_trip("2022-12-31 23:55", total_amount=10),
    make_trip("2023-01-10 08:00", total_amount=20, passenger_count=2),
    make_trip("2023-01-10 09:00", total_amount=-20),
    make_trip("2022-12-20 08:00", total_amount=30, file_month="2023-01"),
    make_trip("2023-02-10 08:00", total_amount=40, service="green"),
]
EXPECTED_MONTHLY = [
    (DECEMBER, "yellow", 20),
    (JANUARY, "yellow", 20),
    (FEBRUARY, "green", 40),
]
EXPECTED_HOURLY = [(8, 1.33), (23, 1)]


@pytest.fixture
def landed(tmp_path):
    write_landing_files(tmp_path / "landed", TRIPS)
    return tmp_path / "landed"


@pytest.fixture
def landing(spark, landed):
    return MonthlyFiles(spark, str(landed))


def select_amounts(df):
    return df.select("service", "month_start", "total_amount")


def test_setup_creates_configured_path_and_databases(spark, open_lake, tmp_path):
    lake = open_lake(raw_path=tmp_path / "some where" / "raw")
    run_setup(lake)
    run_setup(lake)
    assert (tmp_path / "some where" / "raw").is_dir()
    assert spark.catalog.databaseExists(lake.refined.name)
    assert spark.catalog.databaseExists(lake.trusted.name)


def test_extract_writes_one_folder_per_file_and_reports_missing_months(
    spark, lake, landing, landed, caplog
):
    write_file(landed / "green_tripdata_2023-01.parquet", GREEN, [], GREEN.fields)
    assert run_extract(
        lake, landing, "01/01/2023", "01/02/2023", ["yellow", "green"]
    ) == [
        ExtractResult("yellow", ["2023-01"], ["2023-02"], damaged_rows=0),
        ExtractResult("green", ["2023-02"], ["2023-01"], damaged_rows=0),
    ]
    data_folders = [
        name for name in lake.raw.folder.names() if not name.startswith("_")
    ]
    assert data_folders == ["green_tripdata_2023-02-01", "yellow_tripdata_2023-01-01"]
    assert "no yellow file for 2023-02" in caplog.text
    raw_df = spark.read.parquet(f"{lake.raw.folder.path}/yellow_tripdata_*")
    assert raw_df.columns == [*YELLOW.fields, "service", "month_start"]
    assert raw_df.count() == 3
    assert spark.catalog.listTables(lake.refined.name) == []


def test_extract_handles_schema_drift_within_one_run(lake, landing, landed):
    drifted_fields = {
        name.upper(): dtype for name, dtype in sorted(YELLOW.fields.items())
    }
    drifted_fields |= {
        "PASSENGER_COUNT": "bigint",
        "TOTAL_AMOUNT": "string",
        "district_fee": "double",
    }
    # The second amount is intentionally malformed.
    february_trips = [
        make_trip("2023-02-01 00:00", total_amount=amount) for amount in ("7.5", "7,5")
    ]
    write_landing_files(landed, february_trips, drifted_fields)
    (result,) = run_extract(lake, landing, "01/01/2023", "01/02/2023", [YELLOW])
    assert result.damaged_rows == 1
    assert_rows_equal(
        lake.raw.read_trips([YELLOW]).select("month_start", "total_amount"),
        [
            (JANUARY, 20),
            (JANUARY, -20),
            (JANUARY, 30),
            (FEBRUARY, 7.5),
            (FEBRUARY, None),
        ],
    )


@pytest.mark.parametrize("job", [run_extract, run_load])
@pytest.mark.parametrize(
    "arguments",
    [
        ("2023-01", "2023-02", ["green"]),
        (*DATE_RANGE[::-1], ["green"]),
        (*DATE_RANGE, ["green", "blue"]),
    ],
)
def test_rejects_invalid_arguments_before_writing(lake, landing, job, arguments):
    with pytest.raises(ValueError):
        job(lake, landing, *arguments)
    assert not lake.raw.folder.exists()


def test_extract_raises_on_missing_landing_folder(spark, lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_extract(
            lake, MonthlyFiles(spark, str(tmp_path / "typo")), *DATE_RANGE, SERVICES
        )


def test_failed_extract_preserves_existing_raw_folder(lake, landing):
    class UnreadableSource(MonthlyFiles):
        def read(self, service, months):
            error_col = F.raise_error("bad block").cast("double")
            return [
                df.withColumn("extra", error_col)
                for df in super().read(service, months)
            ]

    extract_months(lake, landing, [YELLOW], ["2023-01"])
    with pytest.raises(Exception, match="bad block"):
        run_extract(
            lake, UnreadableSource(landing.spark, landing.path), *DATE_RANGE, [YELLOW]
        )
    assert lake.raw.read_trips([YELLOW], ["2023-01"]).count() == 3
    with pytest.raises(RuntimeError, match="half-written.*2022-12-01"):
        run_transform(lake, [YELLOW])


def test_transform_rejects_raw_folder_missing_timestamp_column(spark, lake, landing):
    run_extract(lake, landing, *DATE_RANGE, [YELLOW])
    no_dropoff_df = lake.raw.read(YELLOW).drop(YELLOW.dropoff)
    no_dropoff_df.write.parquet((lake.raw.folder / "yellow_tripdata_2023-03-01").path)
    with pytest.raises(ValueError, match=YELLOW.dropoff):
        run_transform(lake, [YELLOW])


def test_transform_logs_when_no_raw_months_exist(lake, caplog):
    run_transform(lake, [GREEN])
    assert f"found no green month to read in {lake.raw.folder.path}" in caplog.text


def test_transform_reads_and_writes_only_requested_service(lake, landing):
    run_extract(lake, landing, *DATE_RANGE, SERVICES)
    run_transform(lake, SERVICES)
    files_before = list_data_files(lake.trips.folder)
    for path in local_path(lake.raw.folder).glob("yellow_*/part-*"):
        path.write_text("spoilt on purpose, so that any read of it fails")
    run_transform(lake, ["green"])
    assert find_changed_folders(files_before, lake.trips.folder) == {
        "service=green/month_start=2023-02-01"
    }


def test_jobs_depend_only_on_persisted_state(open_lake, landing):
    run_setup(open_lake())
    run_extract(open_lake(), landing, *DATE_RANGE, SERVICES)
    run_transform(open_lake(), [GREEN])
    run_transform(open_lake(), [YELLOW])
    run_trusted(open_lake())
    lake = open_lake()
    assert_rows_equal(lake.monthly_mean_amount.read(), EXPECTED_MONTHLY)
    assert_rows_equal(lake.hourly_mean_passengers.read(), EXPECTED_HOURLY)
    assert all(lake.monthly_mean_amount.comments().values())


@pytest.mark.parametrize("publish", [run_trusted, refresh_trusted])
def test_long_lived_session_publishes_data_loaded_by_other_sessions(
    open_lake, landing, publish
):
    long_lived_lake = open_lake()
    run_load(long_lived_lake, landing, *DATE_RANGE, [YELLOW])
    run_load(open_lake(), landing, *DATE_RANGE, SERVICES)
    publish(long_lived_lake)
    assert_rows_equal(long_lived_lake.monthly_mean_amount.read(), EXPECTED_MONTHLY)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, lake, landed):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    class FlakySource(MonthlyFiles):
        def read(self, service, months):
            dfs = super().read(service, months)
            return [df.mapInArrow(fail_first_attempt, df.schema) for df in dfs]

    run_load(lake, FlakySource(spark, str(landed)), *DATE_RANGE, SERVICES)
    assert lake.raw.read_trips(SERVICES).count() == len(TRIPS)
    assert_rows_equal(lake.monthly_mean_amount.read(), EXPECTED_MONTHLY)


def test_load_is_idempotent(lake, landing):
    for _ in range(2):
        run_load(lake, landing, *DATE_RANGE, SERVICES)
        assert lake.raw.read_trips(SERVICES).count() == 5
        assert lake.trips.read().count() == 4
        assert_rows_equal(lake.monthly_mean_amount.read(), EXPECTED_MONTHLY)
        assert_rows_equal(lake.hourly_mean_passengers.read(), EXPECTED_HOURLY)


def test_load_resumes_from_failed_step(open_lake, landing):
    class FailingYellowRawLayer(RawLayer):
        def read(self, service, months=None):
            df = super().read(service, months)
            error_col = F.raise_error("executor lost").cast("bigint")
            return df.withColumn("vendorid", error_col) if service == YELLOW else df

    lake = open_lake()
    failing_lake = replace(lake, raw=FailingYellowRawLayer(**vars(lake.raw)))
    with pytest.raises(Exception, match="executor lost"):
        run_load(
            failing_lake, landing, *DATE_RANGE, [GREEN, YELLOW], run_id="nightly/7"
        )
    assert_rows_equal(select_amounts(lake.trips.read()), [("green", FEBRUARY, 40)])
    assert (
        not lake.monthly_mean_amount.attach()
        and not lake.hourly_mean_passengers.attach()
    )

    lake = open_lake()
    executed_steps = run_load(
        lake, landing, *DATE_RANGE, [GREEN, YELLOW], run_id="nightly/7"
    )
    assert executed_steps == ["transform_yellow", "trusted"]
    assert_rows_equal(lake.monthly_mean_amount.read(), EXPECTED_MONTHLY)
    assert_rows_equal(lake.hourly_mean_passengers.read(), EXPECTED_HOURLY)
    assert (
        run_load(lake, landing, *DATE_RANGE, [GREEN, YELLOW], run_id="nightly/7") == []
    )
    assert "extract" in run_load(
        lake, landing, *DATE_RANGE, [GREEN], run_id="nightly/7"
    )


@pytest.mark.parametrize("months", [None, ["2022-12", "2023-01", "2023-02"]])
def test_resumed_extract_skips_completed_months(lake, landing, monkeypatch, months):
    class FailingJanuaryRawLayer(RawLayer):
        def overwrite(self, service, months, df):
            if "2023-01" in months:
                raise OSError("disk full")
            super().overwrite(service, months, df)

    monkeypatch.setattr(load, "MONTHS_PER_STEP", 1)
    failing_lake = replace(lake, raw=FailingJanuaryRawLayer(**vars(lake.raw)))
    with pytest.raises(OSError, match="disk full"):
        load.load_months(failing_lake, landing, SERVICES, months, run_id="history")
    raw_files = list_data_files(lake.raw.folder)

    load.load_months(lake, landing, SERVICES, months, run_id="history")
    assert find_changed_folders(raw_files, lake.raw.folder) == {
        "yellow_tripdata_2023-01-01"
    }
    assert_rows_equal(lake.monthly_mean_amount.read(), EXPECTED_MONTHLY)


def test_reload_rewrites_only_requested_months_and_refresh_is_incremental(
    lake, landing, landed
):
    run_load(lake, landing, *DATE_RANGE, SERVICES)
    raw_files = list_data_files(lake.raw.folder)
    refined_files = list_data_files(lake.trips.folder)
    write_landing_files(
        landed, [make_trip("2023-02-01 00:05", total_amount=50, file_month="2023-01")]
    )

    run_reload(lake, landing, "yellow", ["2023-01"])
    assert find_changed_folders(raw_files, lake.raw.folder) == {
        "yellow_tripdata_2023-01-01"
    }
    assert find_changed_folders(refined_files, lake.trips.folder) == {
        "service=yellow/month_start=2023-01-01"
    }
    assert refresh_trusted(lake) == ["yellow/2023-01-01"]
    assert refresh_trusted(lake) == []
    assert_rows_equal(
        lake.monthly_mean_amount.read(),
        [(DECEMBER, "yellow", 10), (FEBRUARY, "yellow", 50), (FEBRUARY, "green", 40)],
    )
    assert_rows_equal(lake.hourly_mean_passengers.read(), [(0, 1), (8, 1), (23, 1)])


def test_reload_without_valid_trips_preserves_refined_partition(lake, landing, landed):
    run_reload(lake, landing, GREEN)
    write_landing_files(
        landed, [make_trip("2023-02-10 08:00", total_amount=0, service="green")]
    )
    run_reload(lake, landing, GREEN)
    assert_rows_equal(
        select_amounts(lake.raw.read_trips([GREEN])), [("green", FEBRUARY, 0)]
    )
    assert_rows_equal(select_amounts(lake.trips.read()), [("green", FEBRUARY, 40)])


def test_reload_rejects_file_below_row_count_threshold(lake, landing, landed):
    run_reload(lake, landing, YELLOW, least_share=0.9)
    files_before = list_data_files(lake.raw.folder)
    write_landing_files(landed, TRIPS[1:3])
    with pytest.raises(
        ValueError, match=r"cut short: 2023-01 \(2 rows in place of 3\)$"
    ):
        run_reload(lake, landing, YELLOW, least_share=0.9)
    assert list_data_files(lake.raw.folder) == files_before
    assert run_reload(lake, landing, YELLOW, least_share=0.6).loaded == [
        "2022-12",
        "2023-01",
    ]


def test_supports_custom_service_and_extra_charge_column(lake, landing, landed):
    time_fields = {"start": "timestamp_ntz", "stop": "timestamp_ntz"}
    numeric_fields = dict.fromkeys(
        ["passenger_count", "total_amount", "pier_fee"], "double"
    )
    ferry = Service("ferry", "start", "stop", {**time_fields, **numeric_fields})
    write_file(
        landed / "ferry_tripdata_2023-01.parquet",
        ferry,
        [make_trip(pier_fee=2)],
        ferry.fields,
    )
    extract_months(lake, landing, [GREEN, ferry])
    run_transform(lake, [GREEN, ferry], extra_columns=["pier_fee"])
    assert_rows_equal(
        lake.trips.read().select("service", "pier_fee"), [("ferry", 2), ("green", None)]
    )


def test_quarantine_rerun_overwrites_month_even_with_no_rejected_rows(
    lake, landing, landed
):
    def extract_and_quarantine(trips):
        write_landing_files(landed, trips)
        months = sorted({row["file_month"] for row in trips})
        extract_months(lake, landing, [YELLOW], months)
        run_quarantine(lake, [YELLOW], months)
        return lake.quarantine.read().select("month_start", "reasons")

    december_row = (DECEMBER, "passengers_missing")
    initial_trips = [
        make_trip("2022-12-01 10:00", passenger_count=None),
        make_trip(total_amount=0),
    ]
    assert_rows_equal(
        extract_and_quarantine(initial_trips),
        [december_row, (JANUARY, "amount_not_positive")],
    )
    assert_rows_equal(
        extract_and_quarantine([make_trip(pickup_ts=None)]),
        [december_row, (JANUARY, "pickup_missing")],
    )
    assert_rows_equal(extract_and_quarantine([make_trip()]), [december_row])


def test_published_means_round_half_up(spark, lake):
    write_refined(
        lake, make_trips_df(spark, [make_trip()] * 199 + [make_trip(passenger_count=2)])
    )
    assert_rows_equal(
        indicators.passengers_by_hour(lake.trips.read(), "2023-01"), [(8, 1.01, 200)]
    )
    for publish in (run_trusted, refresh_trusted):
        publish(lake)
        assert_rows_equal(lake.hourly_mean_passengers.read(), [(8, 1.01)])


@pytest.mark.parametrize("order", [*permutations([0, 1]), (1, 1, 0, 0)])
def test_corrections_merge_is_order_independent_and_idempotent(spark, lake, order):
    earlier_ts = datetime(2023, 8, 1)
    later_ts = datetime(2023, 8, 2)
    initial_trips = [make_trip(vendor_id=vendor) for vendor in (1, 2, None, None)] + [
        make_trip("2023-02-01 10:00")
    ]
    deliveries = [
        [
            make_trip(vendor_id=vendor, total_amount=11, delivered_at=earlier_ts)
            for vendor in (None, 2, 6)
        ],
        [make_trip(vendor_id=2, total_amount=12, delivered_at=later_ts)] * 2,
    ]
    table = corrections.corrected_trips_table(lake)
    corrections.store_first_deliveries(lake, make_trips_df(spark, initial_trips))
    files_before = list_data_files(table.folder)
    for index in order:
        updates_df = make_trips_df(
            spark, deliveries[index], delivered_at="timestamp_ntz"
        )
        corrections.merge_deliveries(lake, updates_df)
    assert_rows_equal(
        table.read().select("vendor_id", "total_amount", "delivered_at"),
        [(1, 10, None)] * 2
        + [(2, 12, later_ts)] * 2
        + [(None, 11, earlier_ts), (6, 11, earlier_ts)],
    )
    assert find_changed_folders(files_before, table.folder) == {
        "service=yellow/month_start=2023-01-01"
    }


def test_reconciliation_reports_first_stale_layer(lake, landing, landed):
    def get_statuses():
        report_df = reconcile(lake, landing, [YELLOW]).orderBy("month_start")
        return [row.status for row in report_df.collect()]

    assert get_statuses() == ["not_extracted"] * 2
    extract_months(lake, landing, SERVICES)
    assert get_statuses() == ["refined_outdated"] * 2
    run_transform(lake, SERVICES)
    write_landing_files(landed, [make_trip("2022-12-31 23:55", total_amount=10.01)])
    assert get_statuses() == ["raw_outdated", "in_step"]
    extract_months(lake, landing, [YELLOW], ["2022-12"])
    (landed / "yellow_tripdata_2023-01.parquet").unlink()
    assert_rows_equal(
        reconcile(lake, landing, [YELLOW]),
        [
            ("yellow", DECEMBER, 1, 1, 0, 1, "refined_outdated"),
            ("yellow", JANUARY, 0, 3, 1, 2, "not_landed"),
        ],
    )


@pytest.mark.parametrize("service", SERVICES, ids=lambda service: service.name)
def test_reconciliation_detects_change_in_any_schema_field(
    spark, lake, tmp_path, service
):
    column_mapping = {
        "vendorid": "vendor_id",
        service.pickup: "pickup_ts",
        service.dropoff: "dropoff_ts",
    }
    value_by_type = {
        "string": "Y",
        "timestamp_ntz": datetime(2020, 1, 1),
        "bigint": 7,
        "double": 7,
    }
    changes = [
        {column_mapping.get(name, name): value_by_type[dtype]}
        for name, dtype in service.fields.items()
    ]
    # The last change only moves a value to the next field, which was null.
    changes.append({"extra": None, "mta_tax": 0.5})
    months = [f"{2000 + offset}-01" for offset in range(len(changes))]
    initial_trips = [
        make_trip(service=service.name, file_month=month, extra=0.5) for month in months
    ]
    updated_trips = [row | change for row, change in zip(initial_trips, changes)]
    old_source, new_source = (
        FirstDeliveries(spark, write_data_folder(tmp_path / name, rows))
        for name, rows in {"old": initial_trips, "new": updated_trips}.items()
    )
    extract_months(lake, old_source, [service])
    statuses = [row.status for row in reconcile(lake, new_source, [service]).collect()]
    assert statuses == ["raw_outdated"] * len(changes)


def test_reconciliation_reports_file_without_valid_trips_as_unusable(
    lake, landing, landed
):
    run_reload(lake, landing, GREEN)
    write_landing_files(
        landed, [make_trip("2023-02-10 08:00", total_amount=0, service="green")]
    )
    assert reconcile(lake, landing, [GREEN]).first().status == "raw_outdated"
    run_reload(lake, landing, GREEN)
    assert reconcile(lake, landing, [GREEN]).first().status == "unusable_file"


def test_document_tables_requires_only_descriptions(spark, tmp_path):
    docs_df = make_df(spark, DESCRIPTION_FIELDS, [("trips", "service", "A  fleet.")])
    docs_df.write.parquet(str(tmp_path / "table_docs.parquet"))
    comments = dict(document_tables(spark, str(tmp_path)).collect())
    assert len(comments) == 19 and comments["trips.service"] == "A fleet."


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(spark, lake):
    rows = [make_trip(total_amount=amount) for amount in range(1, 41)] + [
        make_trip("2023-02-01 10:00")
    ]
    write_refined(lake, make_trips_df(spark, rows).repartition(5))
    rows_before = lake.trips.read().collect()
    files_before = list_data_files(lake.trips.folder)
    assert compact(lake.trips, small_file_bytes=100).collect() == []

    assert_rows_equal(compact(lake.trips).drop("bytes"), [("yellow", JANUARY, 5)])
    assert find_changed_folders(files_before, lake.trips.folder) == {
        "service=yellow/month_start=2023-01-01"
    }
    assert len(list_data_files(lake.trips.folder)) == 2
    assert_rows_equal(lake.trips.read(), rows_before)
    assert compact(lake.trips).collect() == []


def test_compaction_balances_duplicate_rows_across_tasks(spark, lake):
    write_refined(lake, make_trips_df(spark, [make_trip()] * 6000).repartition(12))
    (total_bytes,) = lake.trips.files().agg(F.sum("length")).first()
    compact(lake.trips, small_file_bytes=total_bytes // 4 + 1)
    rows_per_file = lake.trips.read().groupBy("_metadata.file_name").count().collect()
    assert [row["count"] for row in rows_per_file] == pytest.approx(
        [3000, 3000], rel=0.3
    )
