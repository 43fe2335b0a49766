"""Tests for standard report ordering, date windows and tie-breaking, and deduplication of hourly records."""

import random
from datetime import date, timedelta

import pytest

from skyledger.functions.clock import utc_today
from skyledger.operators import audits, reports
from skyledger.operators.versions import newest_versions, newest_versions_with_copies
from skyledger.plans import all_plans
from skyledger.schemas import HOUR_KEY
from tests.support import (
    assert_rows_equal,
    at,
    data_dir,
    observation,
    observations,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("name", "sort_key"),
    [
        ("daily_summary", lambda row: (-row.date.toordinal(), row.city)),
        ("hottest_hours", lambda row: -row.apparent_temperature_c),
        ("heat_distribution", lambda row: (row.city, -row.hour_count)),
        ("hourly_profile", lambda row: (row.city, row.hour_of_day)),
        ("rainfall_ranking", lambda row: -row.total_rain_mm),
        ("condition_frequency", lambda row: (row.city, -row.hours)),
        ("duplicate_keys", lambda row: -row.row_count),
    ],
)
def test_reports_are_sorted(spark, name, sort_key):
    keys = [
        sort_key(row) for row in all_plans()[name](spark, data_dir("sf0.001")).collect()
    ]
    assert keys and keys == sorted(keys)


def test_lookback_window_spans_eight_dates_and_has_no_upper_bound(spark):
    hourly_df = observations(
        spark, (observation(24 * (day - 1)) for day in (22, 23, 30, 31))
    )
    assert [
        day.day
        for (day,) in collect_tuples(
            reports.daily_summary(hourly_df, date(2024, 1, 30)), "date"
        )
    ] == [31, 30, 23]


def test_lookback_reference_date_defaults_to_today(spark):
    hourly_df = observations(
        spark, (observation(0, date=utc_today() - timedelta(days)) for days in (6, 9))
    )
    assert reports.recent_days(hourly_df).count() == 1


def test_hottest_hours_are_independent_of_partitioning(spark):
    rows = [observation(hour, apparent_temperature_c=40.0) for hour in range(25)] + [
        observation(99)
    ]
    results = [
        collect_tuples(
            reports.hottest_hours(observations(spark, rows).repartition(n)), "timestamp"
        )
        for n in (1, 7)
    ]
    assert results[0] == results[1] == [(at(hour),) for hour in range(20)]


def test_deduplication_keeps_entire_latest_row_and_breaks_ties_by_value(spark):
    latest_row = observation(0, load=2)
    max_value_row = observation(1, country="Z", temperature_c=1.0)
    superseded_rows = [
        observation(0, load=1, temperature_c=9.0),
        observation(1, country=None, temperature_c=9.0),
    ]
    hourly_df = observations(
        spark,
        [
            latest_row,
            max_value_row,
            max_value_row,
            observation(1, country="Z"),
            *superseded_rows,
        ],
    )
    assert_rows_equal(newest_versions(hourly_df), [latest_row, max_value_row])
    assert_rows_equal(
        newest_versions_with_copies(hourly_df),
        [{**latest_row, "copies": 2}, {**max_value_row, "copies": 4}],
    )


@pytest.mark.parametrize(
    "column", ["country", "temperature_c", "precipitation", "windspeed_kmh"]
)
def test_column_pruning_does_not_change_selected_version(spark, column):
    rng = random.Random(2)
    values_by_column = {
        "country": [None, "A"],
        "temperature_c": [None, 1.0],
        "precipitation": [0.0, 1.0],
        "windspeed_kmh": [1.0, 2.0],
    }
    rows = [
        observation(
            n // 4,
            **{name: rng.choice(values) for name, values in values_by_column.items()}
        )
        for n in range(200)
    ]
    hourly_df = observations(spark, rows)
    assert_rows_equal(
        newest_versions(hourly_df, column),
        newest_versions_with_copies(hourly_df).select(*HOUR_KEY, column),
    )


def test_reverting_to_earlier_location_creates_new_version(spark):
    country_by_load = {0: "A", 0.001: "A", 0.002: None, 5: None, 9: "A"}
    hourly_df = observations(
        spark,
        (
            observation(0, load=load, country=name)
            for load, name in country_by_load.items()
        ),
    )
    assert_rows_equal(
        audits.location_history(hourly_df).drop("city", "latitude", "longitude"),
        [
            (1, "A", at(0), at(0.002), 2),
            (2, None, at(0.002), at(9), 2),
            (3, "A", at(9), None, 1),
        ],
    )


def test_revisions_compare_against_previous_load(spark):
    readings = [(0, 1.0), (0.001, 1.0), (0.002, None), (5, None), (9, 2.0), (9, 3.0)]
    hourly_df = observations(
        spark,
        (observation(0, load=load, temperature_c=value) for load, value in readings),
    )
    assert_rows_equal(
        audits.reading_revisions(hourly_df).drop(*HOUR_KEY),
        [
            (at(0.002), "temperature_c", at(0.001), 1.0, None),
            (at(9), "temperature_c", at(5), None, 3.0),
        ],
    )


def test_city_is_stale_when_data_ends_before_last_hour_of_yesterday(spark):
    last_hour_by_city = {"Fresh": 9 * 24 - 1, "Behind": 9 * 24 - 2, "Dropped": 23}
    hourly_df = observations(
        spark, (observation(hour, city) for city, hour in last_hour_by_city.items())
    )
    stale_df = audits.stale_cities(hourly_df, date(2024, 1, 10)).select(
        "city", "days_behind", "needs_backfill"
    )
    assert_rows_equal(stale_df, [("Behind", 1, False), ("Dropped", 8, True)])


def test_name_variants_match_across_case_and_unicode_form_but_not_accents(spark):
    composed, decomposed = "Caf\u00e9", "Cafe\u0301"
    names = [composed, composed, decomposed, composed.upper(), "Cafe"]
    variants_df = audits.name_variants(
        observations(spark, (observation(0, name) for name in names))
    )
    assert_rows_equal(
        variants_df, [(name, names.count(name), composed, 3) for name in names[1:4]]
    )


def test_names_differing_by_script_digits_or_invisible_characters_are_not_variants(
    spark,
):
    names = [
        "さかい",
        "サカイ",
        "Oak1",
        "Oak\u0661",
        "Elm",
        "El\u200bm",
        "Straße",
        "STRASSE",
    ]
    variants_df = audits.name_variants(
        observations(spark, (observation(0, name) for name in names))
    )
    assert_rows_equal(
        variants_df, [("Straße", 1, "STRASSE", 2), ("STRASSE", 1, "STRASSE", 2)]
    )
