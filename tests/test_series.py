"""Boundary tests for time series gaps, consecutive runs and windows."""

import random
from itertools import pairwise

import pytest

from skyledger.operators import series, summaries
from tests.support import (
    assert_rows_equal,
    at,
    observation,
    observations,
    collect_tuples,
)


def make_hourly_observations(spark, column, values_by_hour):
    return observations(
        spark,
        (
            observation(hour, **{column: value})
            for hour, value in values_by_hour.items()
        ),
    )


def test_gaps_match_python_reference(spark):
    rng = random.Random(3)
    # Hour 1658 does not exist in the session time zone because daylight saving time starts then.
    hours = sorted({*rng.sample(range(1600, 1800), 140), *range(1900, 1970), 2500})
    expected = [
        ("Ash", at(a + 1), at(b - 1), b - a - 1)
        for a, b in pairwise(hours)
        if b - a > 1
    ]
    assert_rows_equal(
        series.missing_hour_gaps(observations(spark, map(observation, hours * 2))),
        expected,
    )


def test_interpolates_only_gaps_up_to_six_hours(spark):
    hourly_df = make_hourly_observations(
        spark, "temperature_c", {0: None, 2: 0.0, 4: None, 9: 14.0, 17: 1.0, 18: None}
    )
    expected = {hour: (None, "missing") for hour in range(19)}
    expected |= {hour: (2.0 * (hour - 2), "interpolated") for hour in range(3, 9)}
    expected |= {2: (0.0, "observed"), 9: (14.0, "observed"), 17: (1.0, "observed")}
    assert_rows_equal(
        series.interpolate_temperature(hourly_df),
        [("Ash", at(hour), *row) for hour, row in expected.items()],
    )


def test_stuck_temperature_run_spans_midnight_but_not_gaps(spark):
    values = {
        **dict.fromkeys(range(21, 27), 5.0),
        **dict.fromkeys(range(28, 39), 5.0),
        33: None,
    }
    assert_rows_equal(
        series.stuck_temperature_runs(
            make_hourly_observations(spark, "temperature_c", values)
        ),
        [("Ash", at(21), at(26), 6, 5.0)],
    )


def test_heat_spells(spark):
    values = {22: 41.0, 23: 54.0, 24: 54.0, 25: 40.9, 26: 45.0, 28: 42.0}
    assert_rows_equal(
        series.heat_spells(
            make_hourly_observations(spark, "apparent_temperature_c", values)
        ).drop("city"),
        [
            (at(22), at(24), 3, 2, 54.0, at(23)),
            (at(26), at(26), 1, 0, 45.0, at(26)),
            (at(28), at(28), 1, 0, 42.0, at(28)),
        ],
    )


def test_rain_six_hours_apart_is_one_event(spark):
    events_df = series.rain_events(
        make_hourly_observations(
            spark, "precipitation", {0: 1.0, 3: -1.0, 6: 2.0, 13: 0.5}
        )
    )
    assert_rows_equal(
        events_df.drop("city"),
        [(at(0), at(6), 2, 3.0, 2.0, None), (at(13), at(13), 1, 0.5, 0.5, 7)],
    )


def test_rolling_windows_are_time_based_and_break_ties_by_earliest(spark):
    hourly_df = make_hourly_observations(
        spark, "precipitation", {0: 0.3, 3: 0.1, 5: 0.2, 24: -1.0, 71: 1.5}
    )
    assert_rows_equal(
        series.peak_rolling_rainfall(hourly_df.filter("hour_of_day < 23")).drop("city"),
        [(3, 0.3, at(0), 1), (24, 0.6, at(5), 3), (72, 0.6, at(5), 3)],
    )
    assert_rows_equal(
        series.peak_rolling_rainfall(hourly_df, [72]), [("Ash", 72, 1.1, at(71), 5)]
    )


def test_missing_days_are_excluded_from_baseline(spark):
    hourly_df = make_hourly_observations(
        spark, "temperature_c", {0: 10.0, 24: 20.0, 8 * 24: 5.0}
    )
    anomalies_df = series.daily_temperature_anomalies(hourly_df).drop("city", "date")
    assert_rows_equal(
        anomalies_df,
        [
            (10.0, 0, None, None, None),
            (20.0, 1, 10.0, 10.0, 10.0),
            (5.0, 1, 20.0, -15.0, None),
        ],
    )


def test_dominant_condition_ignores_unknown_weather(spark):
    conditions = {
        0: (45, "Fog"),
        1: (0, "Clear sky"),
        2: (98, "unknown"),
        3: (98, "unknown"),
        24: (-1, "unknown"),
    }
    rows = (
        observation(hour, wmo_weather_code=code, weather_description=description)
        for hour, (code, description) in conditions.items()
    )
    daily_df = summaries.dominant_daily_condition(observations(spark, rows)).drop(
        "city", "date"
    )
    assert_rows_equal(
        daily_df, [(4, "Fog", 1, 45, "Fog"), (1, "unknown", 0, -1, "unknown")]
    )


def test_previous_rank_is_null_after_missing_week(spark):
    ranks_df = summaries.weekly_rainfall_ranks(
        observations(spark, map(observation, (-1, 0, 14 * 24)))
    )
    assert [
        rank
        for _, rank in sorted(collect_tuples(ranks_df, "week_start", "previous_rank"))
    ] == [None, 1, None]


def test_wind_distribution_handles_city_without_readings(spark):
    distribution_df = summaries.wind_distribution(
        observations(spark, [observation(0, wind_category="storm")])
    )
    assert_rows_equal(distribution_df, [("Ash", 0, 0, 0, 0, 0, 0, 1, None, None)])


def test_rollup_returns_grand_total_for_empty_table(spark):
    assert_rows_equal(
        summaries.country_month_rollup(observations(spark, [])),
        [("total", None, None, 0, 0, None, None, 0)],
    )


def test_spike_detection_requires_both_adjacent_hours_and_ignores_step_changes(spark):
    values = {
        0: 5.1,
        1: 15.2,
        2: 4.0,
        3: 14.0,
        4: 0.0,
        5: 20.0,
        6: 20.0,
        8: 99.9,
        9: 20.0,
        10: 99.9,
        11: None,
    }
    spikes_df = series.temperature_spikes(
        make_hourly_observations(spark, "temperature_c", values)
    )
    assert_rows_equal(
        spikes_df.select("timestamp", "spike_c"),
        [(at(1), 10.1), (at(4), -14.0), (at(9), -79.9)],
    )


@pytest.mark.parametrize("earlier", [-1e11, -1e18])
def test_rolling_rainfall_is_unaffected_by_values_outside_window(spark, earlier):
    hourly_df = observations(
        spark,
        [observation(0, precipitation=earlier), observation(200, precipitation=0.3)],
    )
    assert set(
        collect_tuples(
            series.peak_rolling_rainfall(hourly_df), "max_rain_mm", "hours_present"
        )
    ) == {(0.3, 1)}
