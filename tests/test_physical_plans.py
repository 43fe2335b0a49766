"""Tests for physical plan properties that determine whether a job scales to large tables."""

import re
from datetime import date

import pytest

from skyledger.loading import runs
from skyledger.operators import reports
from skyledger.operators.versions import newest_versions, newest_versions_with_copies
from skyledger.plans import all_plans
from skyledger.session import temporary_settings
from skyledger.sources.datasets import read_dataset
from skyledger.sources.services import RecordedServices
from skyledger.sources.tables import Table
from tests.support import data_dir, get_executed_plan, observation, observations


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield


def get_query_plan(spark, name):
    return get_executed_plan(all_plans()[name](spark, data_dir("sf0.001")))


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


def test_cleaning_runs_in_single_codegen_stage(spark):
    plan = get_query_plan(spark, "transform_observations")
    assert set(re.findall(r"\*\((\d+)\)", plan)) == {"1"}
    assert "Exchange" not in plan and "Python" not in plan


def test_ingestion_shuffles_and_parses_each_response_once(spark):
    plan = get_query_plan(spark, "ingest_weather")
    assert (
        plan.count("Exchange"),
        plan.count("from_json"),
        plan.count("parseJson"),
    ) == (3, 0, 2)
    assert "Broadcast" not in plan and "Python" not in plan


def test_run_counts_and_load_reuse_cached_parsed_responses(
    spark, warehouse, monkeypatch
):
    plans, input_dir = [], data_dir("sf0.001")
    monkeypatch.setattr(
        Table, "append", lambda _, df: plans.append(get_executed_plan(df))
    )
    monkeypatch.setattr(
        runs, "materialize", lambda df: plans.append(get_executed_plan(df)) or df
    )
    runs.load_runs(
        read_dataset(spark, input_dir, "fetch_runs"),
        RecordedServices(spark, input_dir),
        warehouse,
    )
    assert len(plans) == 2
    for plan in plans:
        downstream_plan, cache_node, _ = plan.partition("InMemoryRelation")
        assert cache_node and not re.search("parseJson|from_json|body", downstream_plan)


def test_frequent_cities_use_two_level_merge(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        plan = get_query_plan(spark, "approx_most_loaded_cities")
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["0", "merge_group"]


def test_hottest_hours_avoids_global_sort(spark):
    assert "TakeOrderedAndProject" in get_query_plan(spark, "hottest_hours")


def test_deduplication_limits_rows_before_shuffle_and_prunes_columns(spark):
    plan = get_query_plan(spark, "stuck_temperature_runs")
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert get_scanned_columns(plan) == {
        "city",
        "timestamp",
        "ingested_at",
        "country",
        "latitude",
        "longitude",
        "temperature_c",
    }


@pytest.mark.parametrize(
    "view", [lambda df: df, newest_versions, newest_versions_with_copies]
)
def test_daily_summary_prunes_old_partitions(spark, warehouse, view):
    table = warehouse.observations()
    table.append(observations(spark, [observation(0), observation(24 * 25)]))
    plan = get_executed_plan(
        reports.daily_summary(view(table.read()), date(2024, 1, 30))
    )
    assert re.search(r"PartitionFilters: \[[^]]*date#\d+ >= 2024-01-23", plan)


@pytest.mark.parametrize(
    "name",
    [
        "run_counts",
        "skipped_cities",
        "deduplicated_rainfall_ranking",
        "weekly_rainfall_ranks",
        "unusual_weather_days",
        "nearest_sites",
        "ambiguous_city_names",
        "neighbour_temperature_check",
    ],
)
def test_plan_has_no_single_partition_shuffle_or_cross_join(spark, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin", get_query_plan(spark, name)
    )
