"""Tests that sketch-based estimates stay within their error bounds."""

import numpy as np
import pytest

from skyledger.operators import sketches
from skyledger.plans import estimates
from tests.support import data_dir, observation, observations, query, collect_tuples


@pytest.fixture(scope="module", params=["stored", "many cities"])
def folder(request, spark, tmp_path_factory):
    """Return the standard test data directory, or one whose city cardinality is too high for exact sketches."""
    if request.param == "stored":
        return data_dir("sf0.01")
    output_dir = tmp_path_factory.mktemp("cities")
    df = (
        spark.range(600_000)
        .selectExpr(
            "CASE WHEN id % 3 = 0 THEN '' WHEN id % 200 IN (1, 2, 5) THEN 'Oak' ELSE string(id % 150001) END AS city",
            "date_add(DATE'2024-01-01', int(id div 60000) * 2) AS date",
            "TIMESTAMP_NTZ'2024-01-01' + INTERVAL '1' HOUR * (id % 24) AS timestamp",
            "IF(id % 3 = 0, hash(id) / 1e8, NULL) AS apparent_temperature_c",
            "id > 200000 AND id % 7 = 0 AS is_rainy_hour",
        )
        .unionByName(observations(spark, []), allowMissingColumns=True)
    )
    df.write.parquet(f"{output_dir}/hourly_observations.parquet")
    return str(output_dir)


def assert_within_tolerance(estimate, expected):
    assert abs(estimate - expected) <= (max(0.05 * expected, 2) if expected else 0)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    sql = "SELECT city, list(apparent_temperature_c) FROM hourly_observations WHERE apparent_temperature_c IS NOT NULL"
    readings_by_city = dict(
        zip(*query(folder, f"{sql} GROUP BY city").to_pydict().values())
    )
    results = collect_tuples(estimates.approx_feels_like_quantiles(spark, folder))
    assert {row[:2] for row in results} == {
        (city, len(readings)) for city, readings in readings_by_city.items()
    }
    for city, count, *quantiles in results:
        readings = np.array(readings_by_city[city])
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            assert (readings < estimate).sum() <= (probability + 0.01) * count + 1
            assert (readings <= estimate).sum() >= (probability - 0.01) * count - 1


def test_duplicate_rate(spark, folder):
    sql = "SELECT date, count(*), count(DISTINCT (city, timestamp)) FROM hourly_observations GROUP BY 1 ORDER BY 1"
    expected_rows = zip(*query(folder, sql).to_pydict().values())
    results = sorted(collect_tuples(estimates.approx_duplicate_rate(spark, folder)))
    for (day, row_count, key_count, rate), expected in zip(
        results, expected_rows, strict=True
    ):
        assert (
            (day, row_count) == expected[:2]
            and 1 <= key_count <= row_count
            and rate == 1 - key_count / row_count
        )
        assert_within_tolerance(key_count, expected[2])


def test_weekly_coverage(spark, folder):
    sql = """
        SELECT d.date, count(DISTINCT o.date), count(DISTINCT city), count(DISTINCT city) FILTER (is_rainy_hour)
        FROM (SELECT DISTINCT date FROM hourly_observations) d
        JOIN hourly_observations o ON o.date BETWEEN d.date - 7 AND d.date
        GROUP BY 1 ORDER BY 1"""
    expected_rows = zip(*query(folder, sql).to_pydict().values())
    results = sorted(
        collect_tuples(estimates.approx_weekly_city_coverage(spark, folder))
    )
    for (day, date_count, city_count, rainy_city_count), expected in zip(
        results, expected_rows, strict=True
    ):
        assert (day, date_count) == expected[:2] and rainy_city_count <= city_count
        assert_within_tolerance(city_count, expected[2])
        assert_within_tolerance(rainy_city_count, expected[3])


def test_most_loaded_cities(spark, folder):
    counts = dict(
        zip(
            *query(folder, "SELECT city, count(*) FROM hourly_observations GROUP BY 1")
            .to_pydict()
            .values()
        )
    )
    total = sum(counts.values())
    results = collect_tuples(estimates.approx_most_loaded_cities(spark, folder))
    assert {city for city, count in counts.items() if count >= 0.01 * total} <= {
        row[0] for row in results
    }
    for city, estimate, total_rows in results:
        assert (
            total_rows == total
            and counts[city] >= 0.005 * total
            and abs(estimate - counts[city]) <= 0.005 * total
        )


def test_daily_sketch_size_is_bounded(spark):
    cities_df = spark.range(300_000).selectExpr(
        "DATE'2024-01-01' AS date", "string(id) AS city", "true AS is_rainy_hour"
    )
    assert len(sketches.daily_city_sketches(cities_df).first().cities) < 20_000


def test_estimates_are_exact_for_single_row(spark):
    observations_df = observations(spark, [observation(0)])
    assert collect_tuples(sketches.most_loaded_cities(observations_df)) == [
        ("Ash", 1, 1)
    ]
    assert collect_tuples(sketches.duplicate_rate(observations_df).drop("date")) == [
        (1, 1, 0.0)
    ]


def test_most_loaded_cities_is_empty_for_empty_input(spark):
    assert collect_tuples(sketches.most_loaded_cities(observations(spark, []))) == []
