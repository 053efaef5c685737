"""Tests that streaming matches batch regardless of file splits, ordering, restarts and replays."""

import random
from datetime import date, datetime

import pytest

from tests.awkward import ZONES
from tests.compare import (
    assert_rows_equal,
    find_changed_folders,
    list_data_files,
    local_path,
)
from tests.made_up import (
    DRIFTED_YELLOW_FIELDS,
    ZONE_FIELDS,
    make_df,
    make_trip,
    write_file,
)
from tripstrata.plans.compaction import compact
from tripstrata.services import YELLOW
from tripstrata.streaming import deliveries, indicators, queries, trips
from tripstrata.streaming.arrivals import read_file_stream, read_trip_stream


def stream_districts(lake, stream):
    return indicators.maintain_district_demand(
        lake, stream, make_df(lake.spark, ZONE_FIELDS, ZONES)
    )


def delete_last_commit(lake, table):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = local_path(lake.progress) / "streams" / table.name / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def test_late_trip_rewrites_only_its_year_partition(spark, lake, tmp_path):
    def ingest_file(name, rows):
        write_file(tmp_path / "in" / name, YELLOW, rows)
        stream = read_trip_stream(spark, {YELLOW: tmp_path / "in"})
        return indicators.maintain_monthly_mean_amount(lake, stream)

    table = ingest_file(
        "a.parquet",
        [make_trip("2022-11-05 10:00"), make_trip("2022-12-05 10:00"), make_trip()],
    )
    assert table.read().count() == 3
    files_before = list_data_files(table.folder)
    ingest_file(
        "b.parquet",
        [make_trip("2022-12-06 10:00", total_amount=20, file_month="2023-02")],
    )
    assert find_changed_folders(files_before, table.folder) == {"year=2022"}
    assert_rows_equal(
        table.read().select("month_start", "trips", "mean_amount"),
        [
            (date(2022, 11, 1), 1, 10),
            (date(2022, 12, 1), 2, 15),
            (date(2023, 1, 1), 1, 10),
        ],
    )


def test_compaction_rejects_streaming_file_sink_table(spark, lake, tmp_path):
    write_file(tmp_path / "in" / "a.parquet", YELLOW, [make_trip()])
    table = trips.refine_trip_stream(
        lake, read_trip_stream(spark, {YELLOW: tmp_path / "in"})
    )
    with pytest.raises(ValueError, match="no partitions that can be replaced"):
        compact(table)


def test_keeps_latest_delivery_across_micro_batches_and_replays(
    spark, open_lake, tmp_path
):
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in DRIFTED_YELLOW_FIELDS.items()
    )

    def run_stream():
        stream = read_file_stream(spark, tmp_path / "in", schema)
        return deliveries.apply_deliveries(open_lake(), stream, YELLOW)

    def ingest_and_get_amounts(name, *trip_specs):
        rows = [
            make_trip(
                file_month=month,
                delivered_at=datetime(2023, 8, day),
                total_amount=amount,
            )
            for month, day, amount in trip_specs
        ]
        write_file(
            tmp_path / "in" / f"{name}.parquet", YELLOW, rows, DRIFTED_YELLOW_FIELDS
        )
        delete_last_commit(open_lake(), run_stream())
        return sorted(row.total_amount for row in run_stream().read().collect())

    initial_amounts = ingest_and_get_amounts(
        "first", ("2023-03", 5, 1), ("2023-03", 4, 9), ("2023-07", 1, -7)
    )
    assert initial_amounts == [-7, 1]
    files_before = list_data_files(run_stream().folder)
    assert ingest_and_get_amounts("more", ("2023-03", 5, 1), ("2023-03", 5, 2)) == [
        -7,
        1,
        1,
        2,
    ]
    assert ingest_and_get_amounts("newer", ("2023-03", 5, 9), ("2023-03", 6, 3)) == [
        -7,
        3,
    ]
    assert ingest_and_get_amounts("older", ("2023-03", 5, 9)) == [-7, 3]
    assert find_changed_folders(files_before, run_stream().folder) == {
        "month_start=2023-03-01"
    }
