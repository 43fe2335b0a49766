"""Tests for model agreement with NumPy references, holdout accuracy and data leakage."""

import numpy as np
import pandas as pd
import pytest

from skyledger.models import climate, daily_cycle, next_day, outlook, rain_chance
from skyledger.plans import models, result_sql
from skyledger.sources.datasets import read_observations
from tests.support import (
    assert_rows_equal,
    at,
    data_dir,
    make_dataframe,
    observation,
    observations,
    query,
    collect_tuples,
)

parametrize_scale = pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])


def stored_hours(scale):
    hourly_pdf = query(data_dir(scale), result_sql("shared/hours")).to_pandas()
    return hourly_pdf.sort_values(["city", "timestamp"])


def result(spark, plan, scale):
    return plan(spark, data_dir(scale)).toArrow().to_pandas()


def join_lagged_hours(hourly_pdf, lag_hours):
    lagged_pdf = hourly_pdf.assign(
        timestamp=hourly_pdf.timestamp + pd.Timedelta(hours=lag_hours)
    )
    return hourly_pdf.merge(
        lagged_pdf, on=["city", "timestamp"], suffixes=("", "_before")
    )


def scored_rows_match(scored_pdf, expected_pdf, column_map):
    actual_rows = sorted(
        scored_pdf[["city", "timestamp", *column_map]].itertuples(index=False)
    )
    return actual_rows == sorted(
        expected_pdf[["city", "timestamp", *column_map.values()]].itertuples(
            index=False
        )
    )


def test_diurnal_cycle_matches_least_squares_fit(spark):
    hourly_pdf = stored_hours("sf0.01").query("-90 <= temperature_c <= 60")
    basis = np.array(
        [
            [1, np.cos(np.pi * hour / 12), np.sin(np.pi * hour / 12)]
            for hour in range(24)
        ]
    )
    expected = []
    for city, city_pdf in hourly_pdf.groupby("city"):
        if city_pdf.hour_of_day.nunique() >= 12:
            coefficients, (sse,), *_ = np.linalg.lstsq(
                basis[city_pdf.hour_of_day], city_pdf.temperature_c
            )
            peak_hour = np.argmax(basis @ coefficients)
            rmse = np.sqrt(sse / len(city_pdf))
            expected.append(
                (
                    city,
                    len(city_pdf),
                    *coefficients,
                    np.hypot(*coefficients[1:]),
                    peak_hour,
                    rmse,
                )
            )
    assert_rows_equal(models.diurnal_cycle_fit(spark, data_dir("sf0.01")), expected)


def test_diurnal_fit_peaks_at_midnight_when_constant_and_skips_sparse_cities(spark):
    rows = [
        observation(hour, city, temperature_c=7.3)
        for city, hour_count in (("Flat", 13), ("Few", 11))
        for hour in range(hour_count)
    ]
    fits_df = daily_cycle.diurnal_cycle_fit(
        observations(spark, [*rows, observation(0, "One", temperature_c=1.0)])
    )
    assert_rows_equal(fits_df, [("Flat", 13, 7.3, 0.0, 0.0, 0.0, 0, 0.0)])


def test_outlook_matches_transition_matrix_power(spark):
    expected = []
    for city, city_pdf in stored_hours("sf0.01").groupby("city"):
        codes, states = pd.factorize(city_pdf.weather_description)
        is_consecutive = np.diff(city_pdf.timestamp) == np.timedelta64(1, "h")
        transitions = np.zeros((len(states), len(states)))
        np.add.at(
            transitions, (codes[:-1][is_consecutive], codes[1:][is_consecutive]), 1
        )
        transitions += np.diag(transitions.sum(axis=1) == 0)
        for horizon in (1, 6, 24):
            probs = np.linalg.matrix_power(
                transitions / transitions.sum(axis=1, keepdims=True), horizon
            )[codes[-1]]
            expected += [
                (city, horizon, state, states[codes[-1]], prob)
                for state, prob in zip(states, probs)
            ]
    assert_rows_equal(models.condition_outlook(spark, data_dir("sf0.01")), expected)


def test_state_without_outgoing_transitions_is_absorbing(spark):
    hourly_df = observations(
        spark,
        [observation(0), observation(1), observation(5, weather_description="Fog")],
    )
    assert_rows_equal(
        outlook.condition_outlook(hourly_df, [6]),
        [("Ash", 6, "Fog", "Fog", 1.0), ("Ash", 6, "Clear sky", "Fog", 0.0)],
    )


@parametrize_scale
def test_climate_clusters_converge_and_outperform_temperature_bands(spark, scale):
    cities_pdf = result(spark, models.climate_clusters, scale).sort_values("avg_temp_c")
    readings_by_city = stored_hours(scale).groupby("city")[
        ["temperature_c", "relative_humidity_pct", "windspeed_kmh", "is_rainy_hour"]
    ]
    features = cities_pdf.iloc[:, 1:5].to_numpy()
    np.testing.assert_allclose(
        features, readings_by_city.mean().dropna().sort_values("temperature_c")
    )

    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = cities_pdf.cluster_id.to_numpy()
    assert set(labels) == set(range(5))
    sq_distances = (
        (points[:, None] - [points[labels == label].mean(axis=0) for label in range(5)])
        ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= sum(
        ((band - band.mean(axis=0)) ** 2).sum() for band in np.array_split(points, 5)
    )


@pytest.mark.parametrize("kinds", [0, 1, 3, 5])
def test_no_empty_clusters_when_most_cities_are_identical(spark, kinds):
    wind_speeds = [0.0] * 30 * bool(kinds) + [float(i) for i in range(1, kinds)]
    shared_features = {"temperature_c": 0.1, "relative_humidity_pct": 50.0}
    hourly_df = observations(
        spark,
        (
            observation(0, f"City {n}", windspeed_kmh=speed, **shared_features)
            for n, speed in enumerate(wind_speeds)
        ),
    )
    assignments = set(
        collect_tuples(
            climate.climate_clusters(hourly_df), "avg_windspeed_kmh", "cluster_id"
        )
    )
    assert (
        len(assignments) == len({cluster_id for _, cluster_id in assignments}) == kinds
    )


def test_stormy_day_has_highest_anomaly_score(spark):
    def make_readings(hour):
        wind_speed = 80.0 if hour // 24 == 6 else 10.0
        return {
            "temperature_c": 99.9 if hour == 30 else 15 + 8 * np.sin(np.pi * hour / 12),
            "windspeed_kmh": wind_speed,
        }

    scores_df = daily_cycle.unusual_weather_days(
        observations(
            spark, (observation(h, **make_readings(h)) for h in range(24 * 20))
        )
    )
    assert scores_df.count() == 20
    assert collect_tuples(
        scores_df.where("score > 0.5"),
        "date",
        "main_cause",
        "overall_rank",
        "city_rank",
    ) == [(at(6 * 24).date(), "wind", 1, 1)]


@parametrize_scale
def test_imputation_outperforms_air_temperature_baseline(spark, scale):
    scored_pdf = result(spark, models.impute_apparent_temperature, scale)
    valid_pdf = (
        stored_hours(scale)
        .query("-90 <= temperature_c <= 60")
        .dropna(subset=["relative_humidity_pct", "windspeed_kmh"])
    )
    assert scored_rows_match(
        scored_pdf,
        valid_pdf[
            valid_pdf.apparent_temperature_c.isna()
            | (valid_pdf.timestamp.dt.day % 5 == 0)
        ],
        {},
    )
    assert np.isfinite(scored_pdf.predicted_c).all()

    test_pdf = scored_pdf.query("row_role == 'test'").merge(
        valid_pdf[["city", "timestamp", "temperature_c"]]
    )
    model_mae, baseline_mae = (
        (test_pdf[column] - test_pdf.apparent_temperature_c).abs().mean()
        for column in ("predicted_c", "temperature_c")
    )
    assert model_mae <= 0.3 * baseline_mae


@parametrize_scale
def test_rain_model_halves_log_loss_of_constant_baseline(spark, scale):
    scored_pdf = result(spark, models.rain_next_hour, scale)
    samples_pdf = join_lagged_hours(stored_hours(scale), 1)
    is_holdout = samples_pdf.timestamp >= "2024-01-24"
    assert scored_rows_match(
        scored_pdf,
        samples_pdf[is_holdout],
        {"is_rainy_hour": "is_rainy_hour", "was_rainy": "is_rainy_hour_before"},
    )

    def log_loss(probability):
        return -np.log(
            np.where(scored_pdf.is_rainy_hour, probability, 1 - probability)
        ).mean()

    assert scored_pdf.rain_probability.between(0, 1, inclusive="neither").all()
    assert log_loss(scored_pdf.rain_probability) <= 0.5 * log_loss(
        samples_pdf[~is_holdout].is_rainy_hour.mean()
    )


@parametrize_scale
def test_forecast_outperforms_persistence_baseline(spark, scale):
    scored_pdf = result(spark, models.next_day_temperature, scale)
    samples_pdf = join_lagged_hours(
        stored_hours(scale).query("-90 <= temperature_c <= 60"), 24
    ).query("timestamp >= '2024-01-24'")
    assert scored_rows_match(
        scored_pdf,
        samples_pdf,
        {"temperature_c": "temperature_c", "previous_day_c": "temperature_c_before"},
    )
    model_mae, baseline_mae = (
        (scored_pdf[column] - scored_pdf.temperature_c).abs().mean()
        for column in ("predicted_c", "previous_day_c")
    )
    assert np.isfinite(scored_pdf.predicted_c).all() and model_mae < 0.9 * baseline_mae


@pytest.mark.parametrize(
    ("plan", "estimate", "hidden", "column", "unaffected"),
    [
        (
            models.impute_apparent_temperature,
            "predicted_c",
            "day(date) % 5 = 0",
            "apparent_temperature_c",
            "true",
        ),
        (
            models.next_day_temperature,
            "predicted_c",
            "date >= '2024-01-26'",
            "temperature_c",
            "day(timestamp) <= 26",
        ),
        (
            models.rain_next_hour,
            "rain_probability",
            "date >= '2024-01-26'",
            "relative_humidity_pct",
            "timestamp <= TIMESTAMP_NTZ'2024-01-26'",
        ),
    ],
)
def test_predictions_have_no_data_leakage(
    spark, tmp_path, plan, estimate, hidden, column, unaffected
):
    original_dir = data_dir("sf0.001")
    halved_expr = (
        f"IF({hidden} AND abs({column}) < 99, {column} / 2, {column}) AS {column}"
    )
    perturbed_df = read_observations(spark, original_dir).selectExpr(
        f"* EXCEPT ({column})", halved_expr
    )
    perturbed_df.write.parquet(str(tmp_path / "hourly_observations.parquet"))
    before_df, after_df = (
        plan(spark, path).where(unaffected).select("city", "timestamp", estimate)
        for path in (original_dir, str(tmp_path))
    )
    assert not before_df.isEmpty()
    assert_rows_equal(after_df, before_df)


def test_untrained_models_fall_back_to_baseline_predictions(spark, tmp_path):
    hourly_df = observations(spark, [observation(0, temperature_c=4.0), observation(1)])
    samples_df = next_day.build_forecast_samples(hourly_df)
    assert_rows_equal(
        next_day.predict(samples_df, next_day.train(samples_df, at(0).date())),
        [("Ash", at(24), None, 4.0, 4.0)],
    )

    samples_df = rain_chance.build_rain_samples(hourly_df)
    model_path = str(tmp_path / "model")
    rain_chance.train(samples_df.where("false"), model_path)
    assert_rows_equal(
        rain_chance.predict(samples_df, model_path), [("Ash", at(1), False, False, 0.5)]
    )


def test_clustering_converges_or_raises(spark):
    rng = np.random.default_rng(3)
    features = ("temperature_c", "relative_humidity_pct", "windspeed_kmh")
    hourly_df = observations(
        spark,
        (
            observation(0, f"City {n}", **dict(zip(features, rng.random(3))))
            for n in range(40)
        ),
    )
    with pytest.raises(RuntimeError, match="not settled"):
        climate.climate_clusters(hourly_df, most_steps=1)

    cities_pdf = climate.climate_clusters(hourly_df, unsettled_share=0).toPandas()
    points = (cities_pdf.iloc[:, 1:4] / cities_pdf.iloc[:, 1:4].std()).to_numpy()
    labels = cities_pdf.cluster_id.to_numpy()
    centroids = [points[labels == label].mean(axis=0) for label in range(5)]
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).all()


def test_training_downweights_large_temperature_changes(spark):
    schema = "timestamp timestamp_ntz, temperature_c double, previous_day_c double"
    schema += ", wobble double, evening double, fading_evening double"

    def fit_coefficient(temperature_change):
        samples_df = make_dataframe(
            spark, schema, [(at(0), temperature_change, 0.0, 1.0, 0.0, 0.0)]
        )
        return next_day.train(samples_df, at(48).date()).coefficients[0]

    assert 0 < fit_coefficient(40.0) < fit_coefficient(10.0)
