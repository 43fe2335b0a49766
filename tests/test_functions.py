"""Unit tests for the SQL expression helpers."""

import json
import math
import random
from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction
from itertools import permutations

import pytest

from skyledger.functions import clock, exact, geo, json_text, labels, parsing
from skyledger.functions.sql import exprs, literal, is_in
from tests.support import make_dataframe, collect_tuples


def check(spark, expression, expected, input_type="string"):
    """Assert that ``expression`` maps each key of ``expected``, passed as column ``x``, to its value."""
    input_df = make_dataframe(
        spark, f"position int, x {input_type}", enumerate(expected)
    )
    results = sorted(
        collect_tuples(input_df.selectExpr("position", expression)),
        key=lambda row: row[0],
    )
    assert dict(zip(expected, (value for _, value in results), strict=True)) == expected


def test_finite_decimal(spark):
    valid = {
        " 12.5 ": 12.5,
        "+3.0": 3.0,
        "1.25e1": 12.5,
        ".5": 0.5,
        "5.": 5.0,
        "61": 61.0,
        "-1E-2": -0.01,
    }
    # Synthetic malformed values.
    invalid = [
        None,
        "",
        " ",
        ".",
        "n/a",
        "NaN",
        "Infinity",
        "inf",
        "12,5",
        "7d",
        "7f",
        "1_0",
        "0x1F",
        "0x1p3",
    ]
    invalid += ["1e999", "1e", "--1", "1 2", "12\n", "\t12", "١٢"]
    check(
        spark,
        parsing.finite_decimal("x"),
        {**valid, "1e308": 1e308, **dict.fromkeys(invalid)},
    )


def test_local_time(spark):
    valid = {
        "2024-02-29T23:00": datetime(2024, 2, 29, 23),
        "2024-03-10T02:00": datetime(2024, 3, 10, 2),
    }
    # Synthetic malformed timestamps.
    invalid = [
        None,
        "",
        "pending",
        "2024-02-30T00:00",
        "2023-02-29T00:00",
        "2024-13-01T00:00",
        "2024-01-01T24:00",
    ]
    invalid += [
        "2024-01-01",
        "2024-01-01 05:00",
        "2024-01-01T05:00:00",
        "2024-1-1T05:00",
        "2024-01-01T05:00\n",
    ]
    check(
        spark,
        parsing.local_time("x"),
        {**valid, "0000-01-01T00:00": None, **dict.fromkeys(invalid)},
    )


def test_iso_date_time_converts_to_utc_only_when_offset_is_present(spark):
    expected = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-30T09:15:36.505279+05:30": datetime(2024, 1, 30, 3, 45, 36, 505279),
        "2024-11-03T06:30:00Z": datetime(2024, 11, 3, 6, 30),
        "2024-01-30T09:15": None,
        "2024-01-30": None,
        "2024-01-30 09:15:36 CET": None,
    }
    check(spark, parsing.iso_date_time("x"), expected)


def test_parses_dates_integers_and_booleans(spark):
    check(
        spark,
        parsing.iso_date("x"),
        {"2024-02-29": date(2024, 2, 29), "2024": None, "2024-01-01 00:00:00": None},
    )
    check(
        spark,
        parsing.whole_number("x"),
        {"-1": -1, "+7": 7, "5.0": None, "1e2": None, "9" * 19: None},
    )
    check(
        spark,
        parsing.flag("x"),
        {"True": True, "FALSE": False, "yes": None, "1": None, "": None},
    )


def test_band_lower_bounds_are_inclusive(spark):
    heat = {
        9.9: "cold",
        10: "comfortable",
        26.9: "comfortable",
        27: "caution",
        31.9: "caution",
        32: "extreme caution",
    }
    heat |= {
        40.9: "extreme caution",
        41: "danger",
        53.9: "danger",
        54: "extreme danger",
        None: "unknown",
    }
    check(spark, labels.HEAT_BANDS.label("x"), heat, "double")
    wind = {
        -1: "calm",
        0.9: "calm",
        1: "light breeze",
        19.9: "light breeze",
        20: "moderate breeze",
    }
    wind |= {
        39.9: "moderate breeze",
        40: "strong breeze",
        61.9: "strong breeze",
        62: "near gale",
        88.9: "near gale",
    }
    check(
        spark,
        labels.WIND_BANDS.label("x"),
        {**wind, 89: "storm", None: "unknown"},
        "double",
    )


def test_weather_codes(spark):
    codes = {61.9: 61, -2.9: -2, None: -1, 2.0**63: -1, -1e30: -1, 2.0**62: 2**62}
    check(spark, labels.weather_code("x"), codes, "double")
    check(
        spark,
        labels.weather_label("x"),
        {**labels.WEATHER_CODES, 56: "unknown", -1: "unknown"},
        "bigint",
    )


def round_half_away_from_zero(value: Fraction, places: int) -> float:
    return math.copysign(
        math.floor(abs(value) * 10**places + Fraction(1, 2)) / 10**places, value
    )


def test_rounded_sums_and_means_are_exact(spark):
    rng = random.Random(1)
    groups = [
        [round(rng.uniform(-40, 40), rng.choice([1, 1, 3, 4, 7])) for _ in range(4)]
        for _ in range(500)
    ]
    groups += [
        [1.005],
        [-1.005],
        [0.004999999999999],
        [-0.004999999999999],
        [0.0025, 0.0025],
        [0.1, 0.2],
        [-0.0001],
    ]
    groups += [[22.849999999999998], [0.0004] * 25, [-0.0004] * 25]
    readings_df = make_dataframe(
        spark,
        "id int, x double",
        [(n, x) for n, group in enumerate(groups) for x in [*group, None]],
    )
    agg_exprs = exprs(
        exact.rounded_sum("x", 2),
        exact.rounded_mean("x", 2),
        exact.rounded_mean("x", 1),
    )

    for group_id, *actual in collect_tuples(
        readings_df.repartition(3).groupBy("id").agg(*agg_exprs)
    ):
        total = sum(Fraction(Decimal(repr(x))) for x in groups[group_id])
        mean = total / len(groups[group_id])
        assert actual == [
            round_half_away_from_zero(total, 2),
            round_half_away_from_zero(mean, 2),
            round_half_away_from_zero(mean, 1),
        ], groups[group_id]


def totals(spark, *groups):
    readings_df = make_dataframe(
        spark,
        "id int, x double",
        [(group_id, x) for group_id, group in enumerate(groups) for x in group],
    )
    aggregated_df = (
        readings_df.coalesce(1)
        .groupBy("id")
        .agg(*exprs(exact.rounded_sum("x", 2), exact.rounded_mean("x", 2)))
    )
    return [row[1:] for row in sorted(collect_tuples(aggregated_df))]


def test_sums_are_exact_across_magnitudes_and_row_orders(spark):
    groups = [
        [1e13, *[0.1] * 100],
        *map(list, permutations([1e17, 0.1, -1e17])),
        [1e15, 3e15],
        [999999.999, 1e6],
    ]
    groups += [
        [0.005, epsilon]
        for epsilon in (1e-300, -1e-300, 5.551115123125783e-17, -5.551115123125783e-17)
    ]
    groups += [[-x for x in group] for group in groups]
    sums = [sum(Fraction(Decimal(repr(x))) for x in group) for group in groups]
    expected = [
        (
            round_half_away_from_zero(total, 2),
            round_half_away_from_zero(total / len(group), 2),
        )
        for total, group in zip(sums, groups)
    ]
    assert totals(spark, *groups, [None]) == [*expected, (None, None)]


@pytest.mark.parametrize(
    "readings", [[1e300, 3e300], [1e17, 3e17], [9e17] * 200, [0.005, 2e-300, -1e-300]]
)
def test_inexact_sum_raises(spark, readings):
    with pytest.raises(Exception, match="cannot be added exactly"):
        totals(spark, readings)


def test_percentage_rounds_half_up(spark):
    check(
        spark,
        exact.percentage("1", "x"),
        {16: 6.3, 3: 33.3, 1: 100.0, 2000: 0.1, 2001: 0.0},
        "bigint",
    )


@pytest.mark.parametrize("read", [json_text.json_object, json_text.spelled_object])
def test_json_parsers_require_single_well_formed_object(spark, read):
    valid = ["{}", ' \n{"a": [1, {"b": null}]}\t', '{"a":"]"}']
    # Synthetic malformed response bodies.
    invalid = [
        None,
        "",
        " ",
        "[]",
        "null",
        "7",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{}',
    ]
    invalid += [
        '{"a":1}]',
        '{"a":1},0] x',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        "<html>",
    ]
    invalid += [
        "{1:2}",
        "{12 :2}",
        *(
            f'{{"a":{number}}}'
            for number in ("1.", "-", "1e", "+1", ".5", "1 2", '1"b"')
        ),
    ]
    expected = {**dict.fromkeys(valid, True), **dict.fromkeys(invalid, False)}
    check(spark, f"{read('x')} IS NOT NULL", expected)


def test_quote_json_numbers_preserves_strings(spark):
    text = r'{"a 1": [1.50, -0, 1e2, "3", "x\"4\\", true, null], "b-2": {"c": 7}}'
    (quoted,) = collect_tuples(
        make_dataframe(spark, "x string", [[text]]).selectExpr(
            json_text.quote_json_numbers("x")
        )
    )[0]
    assert json.loads(quoted) == json.loads(text, parse_float=str, parse_int=str)


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap = datetime(2024, 3, 10, 2, 30)
    dst_overlap = datetime(2024, 11, 3, 1, 30)
    hours = {
        time: int(time.replace(tzinfo=timezone.utc).timestamp() // 3600)
        for time in (dst_gap, dst_overlap)
    }
    check(
        spark,
        clock.epoch_hours("x"),
        {**hours, datetime(1969, 12, 31, 23, 30): -1},
        "timestamp_ntz",
    )
    check(
        spark,
        clock.start_of_hour("x"),
        {dst_gap: datetime(2024, 3, 10, 2)},
        "timestamp_ntz",
    )
    check(
        spark,
        clock.plus_hours("x", 1),
        {dst_overlap: datetime(2024, 11, 3, 2, 30)},
        "timestamp_ntz",
    )
    elapsed_seconds = clock.seconds_between(
        literal(datetime(2024, 3, 10, 0, 0, 0, 250000)), "x"
    )
    check(spark, elapsed_seconds, {datetime(2024, 3, 10, 4): 14399.75}, "timestamp_ntz")


def test_distance_across_antimeridian(spark):
    (distance,) = spark.sql(
        f"SELECT {geo.great_circle_km('0D', '179.5D', '0D', '-179.5D')}"
    ).first()
    assert distance == pytest.approx(math.radians(1) * 6371)


def test_literals_round_trip_through_sql(spark):
    text = "it's a \\n, ${spark.master} and \n é"
    assert collect_tuples(spark.sql(f"SELECT {literal(text)}, {is_in('1', [])}")) == [
        (text, False)
    ]
    with pytest.raises(ValueError, match="zone-less"):
        literal(datetime.now(timezone.utc))
