"""Tests for catalog table writes, schema evolution and comments."""

import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, find_changed_folders, list_data_files
from tests.made_up import make_df
from tripstrata.sources.catalog import Table
from tripstrata.sources.comments import DescriptionMap, DescriptionTable
from tripstrata.sources.lake import Lake
from tripstrata.sources.managed import ManagedTable

FIELDS = {"amount": "double", "part": "string"}

# Designed to break any SQL statement that interpolates a comment without escaping it.
SQL_INJECTION_TEXT = "it's \"x\" \\ ${env:HOME} :path ? '); DROP TABLE t; --"


@pytest.fixture
def table(spark, lake):
    bills_table = Table(lake.refined, "bills", ["part"])
    bills_table.overwrite(make_df(spark, FIELDS, [(1, "a"), (2, "b")]))
    return bills_table


def with_descriptions(table, descriptions):
    return replace(table, descriptions=DescriptionMap({table.name: descriptions}))


def test_overwrite_replaces_only_written_partitions(spark, configure, table):
    configure("spark.sql.sources.partitionOverwriteMode", "static")
    files_before = list_data_files(table.folder)
    table.overwrite(
        make_df(spark, {"PART": "string", "Amount": "double"}, [("b", 3), ("c", 4)])
    )
    assert_rows_equal(table.read(), [(1, "a"), (3, "b"), (4, "c")])
    assert find_changed_folders(files_before, table.folder) == {"part=b", "part=c"}


def test_overwrite_replaces_entire_unpartitioned_table(spark, lake):
    table = Table(lake.trusted, "bills")
    for rows in ([(1, "a"), (2, "b")], [(3, "c")], []):
        table.overwrite(make_df(spark, FIELDS, rows))
        assert_rows_equal(table.read(), rows)


def test_schema_evolution_adds_new_columns_and_allows_missing_ones(spark, table):
    files_before = list_data_files(table.folder)
    table.overwrite(make_df(spark, {**FIELDS, "fee": "double"}, [(3, "c", 0.75)]))
    table.overwrite(make_df(spark, FIELDS, [(5, "b")]))
    assert_rows_equal(table.read(), [(1, None, "a"), (5, None, "b"), (3, 0.75, "c")])
    assert "part=a" not in find_changed_folders(files_before, table.folder)


def test_mid_write_failure_leaves_table_unchanged(spark, table):
    files_before = list_data_files(table.folder)
    df = (
        make_df(spark, FIELDS, [(7, "a"), (8, "b"), (9, "c")])
        .repartition(1)
        .sort("part")
    )
    fail_on_last_row = F.when(
        F.col("part") == "c", F.raise_error("disk full")
    ).otherwise(7.0)
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(df.withColumn("amount", fail_on_last_row))
    assert list_data_files(table.folder) == files_before
    assert_rows_equal(table.read(), [(1, "a"), (2, "b")])
    table.overwrite(df)
    assert_rows_equal(table.read(), [(7, "a"), (8, "b"), (9, "c")])


def test_aggregate_scan_failure_preserves_existing_rows(spark, lake):
    table = Table(lake.trusted, "totals")
    table.overwrite(make_df(spark, FIELDS, [(1, "a")]))
    failing_df = spark.range(9).selectExpr(
        "string(id) AS part", "double(raise_error('lost')) AS x"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df.groupBy("part").agg(F.sum("x").alias("amount")))
    assert_rows_equal(table.read(), [(1, "a")])


def test_new_catalog_recovers_existing_table_with_full_schema(spark, table, open_lake):
    table.overwrite(make_df(spark, {**FIELDS, "fee": "double"}, [(3, "c", 0.75)]))
    reopened_table = Table(open_lake().refined, "bills", ["part"])
    reopened_table.overwrite(make_df(spark, FIELDS, [(5, "b")]))
    assert_rows_equal(
        reopened_table.read(), [(1, None, "a"), (5, None, "b"), (3, 0.75, "c")]
    )


def test_cleared_table_is_empty_and_unwritten_table_raises(lake, table):
    table.clear([("a",), ("b",), ("absent",)])
    assert table.read().collect() == []
    assert table.files().columns == ["part", "path", "length"]
    with pytest.raises(FileNotFoundError, match="no job has written"):
        lake.trips.read()


def test_overwrite_rejects_missing_partition_column(spark, table):
    with pytest.raises(ValueError, match="lack part"):
        table.overwrite(make_df(spark, {"amount": "double"}, [(1,)]))


def test_overwrite_rejects_externally_created_table_with_same_name(spark, lake):
    table = Table(lake.refined, "bills", ["part"])
    lake.refined.create()
    make_df(spark, FIELDS, [(1, "a")]).write.partitionBy("part").saveAsTable(
        table.full_name
    )
    with pytest.raises(ValueError, match="another overwrite mode"):
        table.overwrite(make_df(spark, FIELDS, [(2, "b")]))
    assert_rows_equal(spark.table(table.full_name), [(1, "a")])


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_read_rejects_same_named_table_from_another_lake(
    spark, lake, tmp_path, partition_by
):
    Table(lake.refined, "bills", partition_by).overwrite(
        make_df(spark, FIELDS, [(1, "a")])
    )
    other_lake = Lake.at(spark, tmp_path / "other", refined_db=lake.refined.name)
    with pytest.raises(ValueError, match="or location"):
        Table(other_lake.refined, "bills", partition_by).read()


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_reader_sees_writes_from_another_catalog(spark, open_lake, partition_by):
    writer, reader = (
        Table(open_lake().refined, "bills", partition_by) for _ in range(2)
    )
    writer.overwrite(make_df(spark, FIELDS, [(1, "a")]))
    assert_rows_equal(reader.read(), [(1, "a")])
    writer.overwrite(
        make_df(spark, {**FIELDS, "fee": "double"}, [(2, "a", 0.5), (3, "b", None)])
    )
    assert_rows_equal(
        reader.read().select(*FIELDS, "fee"), [(2, "a", 0.5), (3, "b", None)]
    )


def test_final_stage_failure_preserves_rows_and_comments_across_catalogs(
    spark, open_lake
):
    descriptions = {None: "Totals.", "amount": "Money.", "part": ""}
    table, reopened_table = (
        with_descriptions(Table(open_lake().trusted, "totals"), descriptions)
        for _ in range(2)
    )
    totals_df = (
        make_df(spark, FIELDS, [(2, "b")])
        .groupBy("part")
        .agg(F.sum("amount").alias("amount"))
    )
    failing_df = totals_df.withColumn(
        "amount", F.expr("IF(amount > 0, raise_error('lost'), amount)")
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert not table.attach()

    table.overwrite(make_df(spark, FIELDS, [(1, "a")]))
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    for reader in (table, reopened_table):
        assert_rows_equal(reader.read(), [(1, "a")])
        assert reader.comments() == descriptions

    snapshot_df = reopened_table.read()
    table.overwrite(totals_df)
    assert_rows_equal(snapshot_df, [(1, "a")])
    assert_rows_equal(spark.table(table.full_name), [(2, "b")])


def test_named_catalog_must_be_configured_and_uses_managed_tables(configure, open_lake):
    with pytest.raises(ValueError, match="unknown catalog 'prod'"):
        open_lake(catalog="prod")
    configure("spark.sql.catalog.prod", "org.example.Catalog")
    trips_table = open_lake(catalog="prod", refined_db="clean").trips
    assert (
        isinstance(trips_table, ManagedTable)
        and trips_table.full_name == "`prod`.`clean`.`trips`"
    )


def test_managed_table_creation_schema_evolution_and_ownership_via_sql(
    spark, monkeypatch, lake, tmp_path
):
    # Spark's session catalog supports the same SQL, but not the writer API used for other catalogs.
    monkeypatch.setattr(ManagedTable, "_write", Table._write)
    table = with_descriptions(
        ManagedTable(lake.refined, "bills", ["part"]),
        {None: SQL_INJECTION_TEXT, "fee": "New."},
    )
    table.append(make_df(spark, FIELDS, [(1, "a")]))
    table.append(make_df(spark, {**FIELDS, "fee": "double"}, [(3, "c", 0.75)]))
    assert_rows_equal(table.read(), [(1, None, "a"), (3, 0.75, "c")])
    assert table.comments() == {
        None: SQL_INJECTION_TEXT,
        "amount": "",
        "fee": "New.",
        "part": "",
    }
    assert table.partitions() == [("a",), ("c",)] and table.files().count() == 2
    other_lake = Lake.at(spark, tmp_path / "other", refined_db=lake.refined.name)
    with pytest.raises(ValueError, match="another location"):
        ManagedTable(other_lake.refined, "bills", ["part"]).read()


def test_comments_preserve_special_characters_and_persist_across_overwrites(
    spark, lake
):
    table = Table(lake.refined, "bills", ["part"])
    descriptions = {
        None: f" {SQL_INJECTION_TEXT}\n",
        "part": SQL_INJECTION_TEXT,
        "amount": " two\n\t lines ",
        "gone": "x",
    }
    with_descriptions(table, descriptions).overwrite(make_df(spark, FIELDS, [(1, "a")]))
    table.overwrite(make_df(spark, FIELDS, [(2, "a")]))
    assert table.comments() == {
        None: f" {SQL_INJECTION_TEXT}\n",
        "part": SQL_INJECTION_TEXT,
        "amount": "two lines",
    }
    columns = spark.catalog.listColumns(table.full_name)
    assert [column.description for column in columns] == [
        "two lines",
        SQL_INJECTION_TEXT,
    ]


@pytest.mark.parametrize("column", [None, "amount", "part", "fee"])
def test_overwrite_updates_comments_on_existing_table(spark, table, column):
    with_fee_df = make_df(spark, {**FIELDS, "fee": "double"}, [(3, "b", 0.75)])
    with_descriptions(table, {column: SQL_INJECTION_TEXT}).overwrite(with_fee_df)
    assert table.comments() == {
        None: "",
        "amount": "",
        "fee": "",
        "part": "",
        column: SQL_INJECTION_TEXT,
    }
    assert_rows_equal(table.read(), [(1, None, "a"), (3, 0.75, "b")])


def test_reads_descriptions_from_json(spark, tmp_path):
    entries = [
        {"table_name": "bills", "description": "All bills."},
        {
            "table_name": "Bills",
            "column_name": "AMOUNT",
            "description": SQL_INJECTION_TEXT,
        },
    ]
    (tmp_path / "docs.json").write_text(json.dumps(entries, indent=2))
    descriptions = DescriptionTable.read(spark, f"{tmp_path}/docs.json")
    assert descriptions.of("bills", list(FIELDS)) == {
        None: "All bills.",
        "amount": SQL_INJECTION_TEXT,
    }
