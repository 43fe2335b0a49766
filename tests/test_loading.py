"""Tests for the output, idempotency and restart safety of each load strategy."""

from datetime import date

import pytest

from skyledger.loading import appends, derived, maintenance, merges
from skyledger.operators.cleaning import to_observations
from skyledger.operators.reports import rainfall_ranking
from skyledger.sources.tables import Table
from tests.support import (
    assert_rows_equal,
    at,
    observation,
    observations,
    record,
    records,
    list_data_files,
    collect_tuples,
)

JANUARY_DATES = [None, *(date(2024, 1, day) for day in range(1, 32))]


def create_table(spark, warehouse, rows):
    table = warehouse.observations()
    table.append(observations(spark, rows))
    return table


def get_rewritten_dates(warehouse):
    files = (
        path
        for path in list_data_files(warehouse)
        if "hourly_observations" in path.parts
    )
    return {
        path.parent.name.removeprefix("date=")
        for path in files
        if "edition=0" not in path.parts
    }


def stop(*_):
    raise KeyboardInterrupt


def test_backlog_resumes_after_interruption_and_partial_write(spark, warehouse):
    rows = [
        record(hour, fetched=24 * day + 23.9)
        for day in range(3)
        for hour in (0, 0, 0, 30)
    ]
    backlog_df = records(spark, rows)
    with pytest.raises(KeyboardInterrupt):
        appends.load_backlog(
            warehouse, backlog_df, lambda load, _: load == 2 and stop()
        )
    warehouse.observations().append(
        to_observations(records(spark, rows[8:9]), "fetched_at")
    )

    assert appends.load_backlog(warehouse, backlog_df) == JANUARY_DATES[2:4]
    assert_rows_equal(
        warehouse.observations().read(), to_observations(backlog_df, "fetched_at")
    )

    files_before = list_data_files(warehouse)
    assert appends.load_backlog(warehouse, backlog_df) == []
    assert list_data_files(warehouse) == files_before


@pytest.mark.parametrize("with_the_earlier_ones", [False, True])
def test_late_batch_for_completed_date_is_loaded_once(
    spark, warehouse, with_the_earlier_ones
):
    on_time_rows = [record(0, fetched=10), record(1, fetched=30)]
    late_rows = [
        record(0, fetched=5),
        record(0, fetched=5),
        record(2, fetched=10, batch_id=2),
    ]
    appends.load_backlog(warehouse, records(spark, on_time_rows))
    backlog_df = records(spark, late_rows + on_time_rows * with_the_earlier_ones)

    assert appends.load_backlog(warehouse, backlog_df) == [JANUARY_DATES[1]]
    assert_rows_equal(
        warehouse.observations().read(),
        to_observations(records(spark, on_time_rows + late_rows), "fetched_at"),
    )
    files_before = list_data_files(warehouse)
    assert appends.load_backlog(warehouse, backlog_df) == []
    assert list_data_files(warehouse) == files_before


def test_loads_valid_records_and_quarantines_invalid_records_unchanged(
    spark, warehouse
):
    invalid_record = record(1, temperature_2m="99.9", weathercode=" 3 ")
    quarantine = appends.validate_and_load_records(
        warehouse, records(spark, [record(0), invalid_record, invalid_record])
    )
    assert_rows_equal(
        quarantine.read(), [{**invalid_record, "reasons": "temperature"}] * 2
    )
    assert collect_tuples(warehouse.observations().read(), "timestamp") == [(at(0),)]


def test_watermarks_advance_after_each_load(spark, warehouse):
    table = create_table(
        spark, warehouse, [observation(0), observation(2), observation(9, "Idle")]
    )
    hours_by_load = {1001: [1, 2, 3, 3, 6], 1002: [4, 6, 7]}
    rows = [
        observation(hour, load=load)
        for load, hours in hours_by_load.items()
        for hour in hours
    ]
    batch_df = observations(spark, [*rows, observation(5, "New")])

    assert_rows_equal(
        appends.append_incremental(warehouse, batch_df),
        [
            ("Ash", at(2), at(7), 3, 5, 2),
            ("Idle", at(9), at(9), 0, 0, 0),
            ("New", None, at(5), 1, 0, 0),
        ],
    )
    assert sorted(
        collect_tuples(table.read().filter("city = 'Ash'"), "hour_of_day")
    ) == [(0,), (2,), (3,), (6,), (7,)]
    assert set(
        collect_tuples(appends.append_incremental(warehouse, batch_df), "appended_rows")
    ) == {(0,)}
    assert table.read().count() == 7


def test_interruption_before_watermark_commit_creates_no_duplicates(
    spark, warehouse, monkeypatch
):
    appends.append_incremental(warehouse, observations(spark, [observation(0)]))
    batch_df = observations(spark, [observation(30)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "replace", stop)
        appends.append_incremental(warehouse, batch_df)

    assert_rows_equal(
        appends.append_incremental(warehouse, batch_df),
        [("Ash", at(30), at(30), 0, 1, 0)],
    )
    assert_rows_equal(
        warehouse.observations().read(), [observation(0), observation(30)]
    )


def test_upsert_replaces_entire_row_only_when_strictly_newer(spark, warehouse):
    existing_rows = [observation(hour, temperature_c=1.0) for hour in (0, 1, 24, 25)]
    table = create_table(spark, warehouse, existing_rows)
    newer_row = observation(0, load=1001)
    tied_row = observation(24, temperature_c=9.0)
    older_row = observation(25, load=999, temperature_c=9.0)
    new_key_row = observation(48, load=1)
    batch_df = observations(
        spark, [newer_row, newer_row, tied_row, older_row, new_key_row]
    )

    assert_rows_equal(
        merges.upsert_newer(table, batch_df),
        [("Ash", at(0), "updated"), ("Ash", at(48), "inserted")],
    )
    assert_rows_equal(table.read(), [newer_row, *existing_rows[1:], new_key_row])
    assert get_rewritten_dates(warehouse) == {"2024-01-01", "2024-01-03"}

    files_before = list_data_files(warehouse)
    assert merges.upsert_newer(table, batch_df).isEmpty()
    assert list_data_files(warehouse) == files_before


def test_reload_replaces_only_matching_city_and_date(spark, warehouse):
    unchanged_rows = [
        observation(0, "Other"),
        observation(24),
        observation(25, load=1003),
    ]
    table = create_table(
        spark, warehouse, [observation(0), observation(1), *unchanged_rows]
    )
    latest_rows = [observation(5, load=1002)] * 2
    batch_df = observations(
        spark, [observation(6, load=1001), *latest_rows, observation(24, load=1003)]
    )

    assert_rows_equal(
        merges.replace_reloaded_days(table, batch_df), [("Ash", JANUARY_DATES[1])]
    )
    assert_rows_equal(table.read(), unchanged_rows + latest_rows)

    files_before = list_data_files(warehouse)
    assert merges.replace_reloaded_days(table, batch_df).isEmpty()
    assert list_data_files(warehouse) == files_before


def test_compaction_rewrites_only_settled_dates_with_duplicates(spark, warehouse):
    retained_rows = [
        observation(0, load=1001),
        observation(24),
        observation(48),
        observation(48),
    ]
    table = create_table(
        spark, warehouse, [observation(0, temperature_c=5.0), *retained_rows]
    )

    assert maintenance.compact_settled_dates(table, JANUARY_DATES[10]) == [
        JANUARY_DATES[1]
    ]
    assert_rows_equal(table.read(), retained_rows)
    assert get_rewritten_dates(warehouse) == {"2024-01-01"}
    assert maintenance.compact_settled_dates(table, JANUARY_DATES[10]) == []


def test_relabelling_updates_only_labels_of_missing_readings(spark, warehouse):
    mislabelled_row = observation(
        0, apparent_temperature_c=5.0, heat_index_category="cold", wind_category="storm"
    )
    table = create_table(
        spark,
        warehouse,
        [mislabelled_row, mislabelled_row, observation(1), observation(24)],
    )

    changes_df = maintenance.relabel_missing_readings(table)
    assert_rows_equal(
        changes_df, [("Ash", at(0), at(1000), "cold", "cold", "storm", "unknown")] * 2
    )
    assert_rows_equal(
        table.read(),
        [
            *[{**mislabelled_row, "wind_category": "unknown"}] * 2,
            observation(1),
            observation(24),
        ],
    )
    assert maintenance.relabel_missing_readings(table).isEmpty()
    assert get_rewritten_dates(warehouse) == {"2024-01-01"}


def test_rollup_recomputes_only_affected_days(spark, warehouse):
    def refresh_rollup():
        rollup = derived.refresh_daily_rollup(warehouse, observations(spark, rows))
        return sorted(
            collect_tuples(rollup.read(), "city", "hours", "avg_temp_c", "refreshed")
        )

    rows = [
        observation(0, temperature_c=1.0),
        observation(1, temperature_c=3.0),
        observation(0, "Other"),
    ]
    assert refresh_rollup() == [("Ash", 2, 2.0, False), ("Other", 1, None, False)]
    rows.append(observation(1, load=1002, temperature_c=5.0))
    assert refresh_rollup() == [("Ash", 2, 3.0, True), ("Other", 1, None, False)]

    files_before = list_data_files(warehouse)
    refresh_rollup()
    assert list_data_files(warehouse) == files_before

    late_row = observation(2, "Other", load=1001)
    row_from_applied_load = observation(3, "Other", load=1002)
    for expected_hours, row in enumerate([late_row, row_from_applied_load], 2):
        rows.append(row)
        assert refresh_rollup()[1] == ("Other", expected_hours, None, True)


def test_republishing_overwrites_reports(spark, warehouse):
    table = create_table(spark, warehouse, [observation(0), observation(0)])
    assert (
        derived.publish_reports(warehouse, table.snapshot())["duplicate_keys"]
        .read()
        .count()
        == 1
    )
    maintenance.compact_settled_dates(table)
    report_tables = derived.publish_reports(warehouse, table.snapshot())
    assert report_tables["duplicate_keys"].read().isEmpty()
    assert collect_tuples(report_tables["rainfall_ranking"].read(), "total_hours") == [
        (1,)
    ]


def test_reports_can_read_latest_view(spark):
    derived.register_latest_view(
        observations(spark, [observation(0, precipitation=2.0)] * 3)
    )
    assert_rows_equal(
        rainfall_ranking(spark.table(derived.LATEST_VIEW)), [("Ash", 2.0, 1, 1, 100.0)]
    )


def test_storing_sketches_preserves_other_dates(spark, warehouse):
    for hours in ([0, 24], [24, 48]):
        table = derived.store_city_sketches(
            warehouse, observations(spark, map(observation, hours))
        )
    assert sorted(collect_tuples(table.read(), "date")) == [
        (day,) for day in JANUARY_DATES[1:4]
    ]
