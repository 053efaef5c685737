"""Tests that readers of the versioned refined table see only complete, published versions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.compare import list_data_files, local_path
from tests.made_up import write_landing_files, make_trip, make_trips_df
from tripstrata.operators.refine import refine
from tripstrata.plans.load import run_reload
from tripstrata.sources import files
from tripstrata.sources.landing import MonthlyFiles


@pytest.fixture
def lake(open_lake):
    return open_lake(versioned=True)


@pytest.fixture
def months_at(spark):
    def make_refined_trips(amount, *months):
        rows = [
            make_trip(f"2023-0{month}-05 10:00", total_amount=amount)
            for month in months
        ]
        return refine(make_trips_df(spark, rows))

    return make_refined_trips


def totals(df):
    return [
        row.total_amount
        for row in sorted(df.collect(), key=lambda row: row.month_start)
    ]


def test_readers_see_only_complete_published_versions(spark, open_lake, months_at):
    table = open_lake(versioned=True).trips
    first_version = table.stage(months_at(1, 1, 2, 3))
    table.publish(first_version)
    first_snapshot = table.read()
    unpublished_version = table.stage(months_at(99, 1))
    second_version = table.stage(months_at(2, 2, 3, 4))
    assert totals(table.read()) == [1, 1, 1]
    table.publish(second_version)

    assert totals(first_snapshot) == totals(table.read(first_version)) == [1, 1, 1]
    assert totals(spark.sql(f"SELECT * FROM {table.full_name}")) == [1, 2, 2, 2]
    assert totals(open_lake().trips.read()) == [1, 2, 2, 2]
    with pytest.raises(ValueError, match="not among the published"):
        table.read(unpublished_version)


def test_concurrent_reader_always_sees_consistent_snapshot(spark, lake, months_at):
    table = lake.trips

    def load(*amounts):
        for amount in amounts:
            table.publish(table.stage(months_at(amount, 1, 2, 3)))

    load(1)
    snapshots = []
    with ThreadPoolExecutor(1) as pool:
        reload_future = pool.submit(load, 2, 3, 4)
        while not reload_future.done():
            snapshots.append(totals(spark.table(table.full_name)))
    reload_future.result()
    assert snapshots == sorted(snapshots) and all(
        amounts == amounts[:1] * 3 != [] for amounts in snapshots
    )
    assert totals(table.read()) == [4, 4, 4]


def test_withdrawing_version_rolls_back_its_partitions(lake, months_at):
    table = lake.trips
    batches = [months_at(1, 1, 2), months_at(99, 1, 2, 3), months_at(2, 2)]
    first_version, bad_version, last_version = map(table.stage, batches)
    for version in (first_version, bad_version, last_version):
        table.publish(version)
    table.withdraw(bad_version)
    assert totals(table.read()) == [1, 2]
    with pytest.raises(ValueError, match="on top of an earlier one"):
        table.withdraw(first_version)


def test_failed_load_cannot_be_published(lake, months_at):
    table = lake.trips
    failing_col = F.raise_error("executor lost").cast("bigint")
    with pytest.raises(Exception, match="executor lost"):
        table.stage(months_at(1, 1).withColumn("vendor_id", failing_col))
    with pytest.raises(ValueError, match="load failed"):
        table.publish(1)
    assert table.stage(months_at(1, 1)) == 2


def test_reader_with_separate_catalog_sees_consistent_snapshots_during_reloads(
    spark, tmp_path, lake, open_lake
):
    def reload(*amounts):
        for amount in amounts:
            write_landing_files(
                tmp_path / "in",
                [make_trip(f"2023-0{m}-05 10:00", total_amount=amount) for m in "123"],
            )
            run_reload(lake, MonthlyFiles(spark, str(tmp_path / "in")), "yellow")

    reload(1)
    reader, snapshots = open_lake().trips, []
    with ThreadPoolExecutor(1) as pool:
        reload_future = pool.submit(reload, 2, 3)
        while not reload_future.done():
            snapshots.append(totals(reader.read()))
    reload_future.result()
    assert snapshots == sorted(snapshots) and all(
        amounts == amounts[:1] * 3 != [] for amounts in snapshots
    )
    assert totals(reader.read()) == [3, 3, 3]
    assert (
        spark.catalog.getTable(reader.full_name).description
        == reader.comments()[None]
        != ""
    )
    assert all(
        column.description for column in spark.catalog.listColumns(reader.full_name)
    )


def test_writes_in_one_version_are_atomic(lake, months_at):
    lake.trips.overwrite(months_at(1, 1, 2))
    with pytest.raises(OSError), lake.one_version() as transaction:
        transaction.trips.overwrite(months_at(99, 1))
        raise OSError("the second service fails")
    with lake.one_version() as transaction:
        transaction.trips.overwrite(months_at(2, 2))
        assert totals(lake.trips.read()) == [1, 1]
        transaction.trips.overwrite(months_at(2, 3))
    lake.trips.overwrite(months_at(3))
    assert totals(lake.trips.read()) == [1, 2, 2] and lake.trips.versions() == [1, 3]


def test_expire_deletes_only_unreferenced_files(lake, months_at):
    table = lake.history
    for df in (months_at(1, 1, 2, 3), months_at(2, 1), months_at(3, 2)):
        table.overwrite(df)
    files_before = list_data_files(table.folder)
    for _ in range(2):
        assert table.expire(keep=2) == []
        (deleted_file,) = files_before ^ list_data_files(table.folder)
        assert deleted_file.startswith(
            "version=1/service=yellow/month_start=2023-01-01/"
        )
    assert [totals(table.read(version)) for version in (2, 3)] == [[2, 1, 1], [2, 3, 1]]
    for invalid_call in (
        lambda: table.read(1),
        lambda: table.withdraw(2),
        lambda: table.expire(0),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_expire_lists_but_does_not_delete_data_from_earlier_runs(
    monkeypatch, lake, months_at
):
    for amount in (1, 2):
        lake.trips.overwrite(months_at(amount, 1))
    monkeypatch.setattr(files, "_made_in_this_run", set())
    (unreferenced_dir,) = lake.history.expire(keep=1)
    assert local_path(unreferenced_dir).match("version=1/*/*") and list_data_files(
        unreferenced_dir
    )


def test_versioning_cannot_be_enabled_on_existing_unversioned_lake(
    open_lake, months_at
):
    open_lake().trips.overwrite(months_at(1, 1))
    with pytest.raises(ValueError, match="only a new lake"):
        open_lake(versioned=True)
    with pytest.raises(ValueError, match="keeps no versions"):
        open_lake().history.versions()
