"""Tests for warehouse table schemas and for recovery from failed or interrupted writes."""

import tempfile
from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from skyledger import cli, folders, scratch
from skyledger.loading.appends import append_observations
from skyledger.schemas import OBSERVATION_SCHEMA, MissingColumnError
from skyledger.sources.tables import Table
from tests.support import (
    assert_rows_equal,
    collect_file_scans,
    observation,
    observations,
    list_data_files,
    collect_tuples,
)

THREE_DAY_OBSERVATIONS = [observation(hour, temperature_c=1.0) for hour in (0, 24, 48)]
WRITE_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.observations()
    table.append(observations(spark, THREE_DAY_OBSERVATIONS))
    return table


def warmer(df):
    return df.selectExpr(
        "* EXCEPT (temperature_c)", "temperature_c + 1 AS temperature_c"
    )


def read_temperatures(table):
    return [
        value
        for _, value in sorted(
            collect_tuples(table.read(), "timestamp", "temperature_c")
        )
    ]


def test_catalog_schema_matches_declared_schema(spark, warehouse, table):
    catalog_schema = {
        column.name: (column.dataType, column.description)
        for column in spark.catalog.listColumns(table.name)
    }
    assert catalog_schema == {
        f.name: (f.dataType.simpleString(), f.metadata["comment"])
        for f in OBSERVATION_SCHEMA
    }
    assert_rows_equal(warehouse.observations().read(), THREE_DAY_OBSERVATIONS)


def test_append_adds_files_unless_batch_is_empty(spark, warehouse, table):
    files_before = list_data_files(warehouse)
    assert append_observations(table, observations(spark, [])) == 3
    assert list_data_files(warehouse) == files_before
    assert append_observations(table, observations(spark, THREE_DAY_OBSERVATIONS)) == 6
    assert list_data_files(warehouse) > files_before


def test_row_count_uses_parquet_footers_of_current_files(spark, warehouse, table):
    assert warehouse.observations("empty").row_count() == 0
    table.replace(observations(spark, [observation(24)] * 50))
    assert table.row_count() == 52
    assert [
        row_count for _, row_count in collect_file_scans(spark, table.row_count)
    ] == [3]


def test_partition_with_missing_directory_counts_as_empty(spark, table):
    spark.sql(
        f"ALTER TABLE {table.name} PARTITION (date = '2024-01-02') SET LOCATION '{table.root}/absent'"
    )
    assert table.row_count() == 2


def test_append_rejects_missing_column(table):
    with pytest.raises(MissingColumnError, match="wind_category"):
        table.append(table.read().drop("wind_category"))


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_raises_and_leaves_table_unchanged(warehouse, table, write):
    failing_df = table.read().filter(
        "IF(day(timestamp) = 3, raise_error('disk full'), true)"
    )
    with pytest.raises(WRITE_ERRORS, match="disk full"):
        write(table, warmer(failing_df))
    assert_rows_equal(warehouse.observations().read(), THREE_DAY_OBSERVATIONS)
    table.replace(warmer(table.read()))
    assert read_temperatures(table) == [2, 2, 2]


@pytest.fixture
def half_rewritten(table, monkeypatch):
    original_alter = Table._alter

    def interrupt_on_second_partition(self, clause):
        if "2024-01-02" in clause:
            raise KeyboardInterrupt
        original_alter(self, clause)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "_alter", interrupt_on_second_partition)
        table.replace(warmer(table.read()))
    return table


def test_interrupted_rewrite_loses_no_data_and_is_completed_by_next_writer(
    warehouse, half_rewritten
):
    assert read_temperatures(warehouse.observations(for_writing=False)) == [2, 1, 1]
    assert read_temperatures(warehouse.observations()) == [2, 2, 2]


def test_rows_appended_after_interrupted_rewrite_are_preserved(
    spark, warehouse, half_rewritten
):
    half_rewritten.append(observations(spark, [observation(49, temperature_c=7.0)]))
    assert read_temperatures(warehouse.observations()) == [2, 2, 2, 7]


def test_new_catalog_recovers_table_from_files(spark, warehouse, table):
    table.replace(warmer(table.read_partitions([date(2024, 1, 2)])))
    table.append(
        observations(
            spark,
            [observation(25, temperature_c=7.0), observation(72, temperature_c=8.0)],
        )
    )
    assert read_temperatures(table) == [1, 2, 7, 1, 8]
    assert read_temperatures(
        replace(warehouse, namespace=f"{warehouse.namespace}_anew").observations()
    ) == [1, 2, 7, 1, 8]


def test_same_table_name_at_different_location_is_rejected(warehouse, table, tmp_path):
    with pytest.raises(ValueError, match="already exists"):
        replace(warehouse, location=str(tmp_path / "elsewhere")).observations()


def test_snapshot_is_isolated_from_later_writes(spark, table):
    table.replace(warmer(table.read_partitions([date(2024, 1, 1)])))
    snapshot_df = table.snapshot()
    expected = collect_tuples(table.read())
    table.append(observations(spark, THREE_DAY_OBSERVATIONS))
    table.replace(warmer(table.read()))
    assert_rows_equal(snapshot_df, expected)


def test_snapshot_does_not_list_input_files_in_python(table, monkeypatch):
    monkeypatch.setattr(type(table.read()), "inputFiles", None)
    assert_rows_equal(
        table.snapshot(since=date(2024, 1, 2)), THREE_DAY_OBSERVATIONS[1:]
    )
    assert table.snapshot(since=date(2025, 1, 1)).isEmpty()


def test_write_does_not_list_earlier_table_versions(spark, table, monkeypatch):
    table.replace(warmer(table.read()))
    monkeypatch.setattr(
        folders, "suffixes", listing_spy := Mock(wraps=folders.suffixes)
    )
    table.replace(warmer(table.read()))
    table.append(observations(spark, THREE_DAY_OBSERVATIONS))
    assert [call.args[1] for call in listing_spy.call_args_list] == [
        f"{table.root}/edition=2"
    ]


def test_rewrites_retain_old_files_and_list_superseded_folders(
    warehouse, table, capsys
):
    files_before = list_data_files(warehouse)
    for _ in range(2):
        table.replace(warmer(table.read_partitions([date(2024, 1, 2)])))
    assert list_data_files(warehouse) > files_before
    assert table.superseded_folders() == [
        f"{table.root}/edition={version}/date=2024-01-02" for version in (0, 1)
    ]
    assert cli.main(["retired", "--warehouse", warehouse.location]) == 0
    assert capsys.readouterr().out.splitlines() == table.superseded_folders()


def test_publish_overwrites_table_even_with_empty_input(spark, warehouse):
    assert [
        warehouse.publish("numbers", spark.range(size)).read().count()
        for size in (3, 2, 0)
    ] == [3, 2, 0]


def test_scratch_folder_is_under_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    assert scratch.scratch_folder(spark, "rows").startswith(
        folders.qualify_path(spark, shared_dir)
    )


def test_staged_files_are_deleted_on_exit(spark):
    with scratch.staged(spark.range(1)) as staged_df:
        file_path = folders.uri_to_path(staged_df.inputFiles()[0])
        assert folders.exists(spark, file_path)
    assert not folders.exists(spark, file_path)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(Mock(conf={}, sparkContext=spark_context), "rows")
