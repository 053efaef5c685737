"""Tests for the CLI, invoking one task at a time as a scheduler would."""

import uuid

import pytest

from tests.compare import assert_rows_equal
from tests.made_up import write_landing_files, make_trip, write_data_folder
from tripstrata.cli import main
from tripstrata.services import YELLOW
from tripstrata.sources.lake import Lake


@pytest.fixture
def command(spark, tmp_path):
    suffix = uuid.uuid4().hex
    lake_args = (
        f"--lake {tmp_path}/lake --refined-db r_{suffix} --trusted-db t_{suffix}"
    )

    def run(command_line):
        main(f"{command_line} {lake_args}".split())
        return f"t_{suffix}.monthly_mean_amount"

    return run


def test_individual_tasks_produce_amount_and_passenger_reports(
    spark, command, tmp_path, capsys
):
    write_landing_files(
        tmp_path / "in",
        [make_trip(total_amount=12.5), make_trip(service="green", passenger_count=2)],
    )
    command("setup")
    date_args = "--start 1/1/2023 --end 1/2/2023"
    command(f"extract --landing {tmp_path}/in {date_args} --services green yellow")
    command("transform --services green yellow")
    command("quarantine --services green --months 2023-01")
    assert spark.table(command("trusted")).count() == 2

    command("amounts --service yellow --first-month 2022-12 --last-month 2023-01")
    assert "12.5" in capsys.readouterr().out
    command(f"passengers --month 2023-01 --output {tmp_path}/answer")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/answer"), [(8, 1.5, 2)])


def test_load_and_reload_from_data_folder(spark, command, tmp_path, capsys):
    updated_trip = make_trip(total_amount=20, delivered_at=make_trip()["dropoff_ts"])
    docs = [("monthly_mean_amount", None, "Our own text.")]
    data_dir = write_data_folder(
        tmp_path / "data", [make_trip()], [updated_trip], docs=docs
    )
    common_args = (
        f"--landing {data_dir} --services yellow --docs {data_dir}/table_docs.parquet"
    )

    monthly_table_name = command(
        f"load {common_args} --layout trips --start 1/1/2023 --end 1/1/2023 --run-id 1"
    )
    assert spark.table(monthly_table_name).first().mean_amount == 10
    command(f"reconcile {common_args} --layout newest")
    assert "raw_outdated" in capsys.readouterr().out
    command(f"reload {common_args} --layout updates")
    command("compact")
    assert spark.table(monthly_table_name).first().mean_amount == 20
    assert spark.catalog.getTable(monthly_table_name).description == "Our own text."


def test_rollback_restores_trips_and_aggregate_tables(spark, command, tmp_path, capsys):
    def collect_table_rows():
        lake = Lake.scratch(spark, f"{tmp_path}/lake")
        tables = (lake.trips, lake.monthly_mean_amount, lake.hourly_mean_passengers)
        return [sorted(table.read().collect()) for table in tables]

    common_args = f"--landing {tmp_path}/in --services green yellow"
    write_landing_files(tmp_path / "in", [make_trip(), make_trip(service="green")])
    command(f"load {common_args} --start 1/1/2023 --end 1/1/2023 --versioned")
    rows_before = collect_table_rows()
    write_landing_files(
        tmp_path / "in",
        [make_trip(total_amount=99), make_trip("2023-02-01 09:00", service="green")],
    )
    command(f"reload {common_args}")
    assert all(old != new for old, new in zip(rows_before, collect_table_rows()))
    command("versions")
    assert "2023-02-01" in capsys.readouterr().out
    command("roll-back")
    command("expire --keep 1")
    assert collect_table_rows() == rows_before


def test_reload_preserves_previously_declared_field(spark, command, tmp_path):
    common_args = f"--landing {tmp_path}/in --services yellow"
    fields_with_fee = YELLOW.with_fields(district_fee="double").fields
    write_landing_files(tmp_path / "in", [make_trip(district_fee=0.5)], fields_with_fee)
    command("setup --tables")
    command(
        f"load {common_args} --start 1/1/2023 --end 1/1/2023 --fields district_fee:double"
    )
    table = Lake.scratch(spark, f"{tmp_path}/lake").trips
    assert table.read().first().district_fee == 0.5
    write_landing_files(
        tmp_path / "in", [make_trip(district_fee=0.75)], fields_with_fee
    )
    command(f"reload {common_args}")
    assert table.read().first().district_fee == 0.75


def test_follow_with_argument_file_is_idempotent(spark, command, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", [make_trip(), make_trip(service="green")]
    )
    (tmp_path / "arguments").write_text(
        f"stream_hourly_passengers\n--data={data_dir}\n"
    )
    for _ in range(2):
        command(f"follow @{tmp_path}/arguments")
    output_df = spark.read.parquet(f"{tmp_path}/lake/trusted/live_hourly_passengers")
    assert [row.trips for row in output_df.collect()] == [2]


def test_runs_query_by_name(spark, small_data, capsys):
    main(["query", "validate_load_requests", "--data", small_data])
    assert "file_count" in capsys.readouterr().out


def test_invalid_argument_exits_with_error_message(command, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        command(
            f"extract --landing {tmp_path} --start 1/5/2023 --end 1/1/2023 --services green"
        )
    assert exc_info.value.code == 1
    assert "before it starts" in capsys.readouterr().err
