"""Tests that large tables are partitioned by row count, minimize shuffles and give the same results as small ones."""

import io
import math
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter

from skyledger.operators import sizing, versions
from skyledger.operators.versions import newest_versions
from skyledger.plans import all_plans, result_sql
from skyledger.session import temporary_settings
from skyledger.spatial import outliers
from skyledger.streaming import runner
from tests.awkward_data import write_edge_case_datasets
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    at,
    data_dir,
    observation,
    observations,
    query,
    collect_tuples,
)


def explain_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def run_as_large(spark, monkeypatch):
    """Run a plan with tiny partitions and no broadcasts, returning its result and its query and write physical plans."""
    plans = []

    def with_plan_capture(write):
        return lambda writer, *args, **options: plans.append(
            explain_plan(writer._df)
        ) or write(writer, *args, **options)

    def run(name, folder):
        row_count = query(folder, "SELECT city FROM hourly_observations").num_rows
        monkeypatch.setattr(sizing, "ROWS_PER_TASK", row_count / 6.5)
        for method in ("parquet", "insertInto"):
            monkeypatch.setattr(
                DataFrameWriter,
                method,
                with_plan_capture(getattr(DataFrameWriter, method)),
            )
        with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            result_df = all_plans()[name](spark, folder)
            plans.append(explain_plan(result_df))
            return result_df.toArrow(), "\n".join(plans)

    return run


def count_shuffles_with_column(column, plans):
    return sum(
        f"{column}#" in columns
        for columns in re.findall(r"\) Exchange\nInput (.*)", plans)
    )


@pytest.mark.parametrize(
    ("rows", "tasks"), [(20, 0), (21, 4), (500, 50), (8000, 200), (16_000, 400)]
)
def test_task_count_scales_with_row_count(spark, monkeypatch, rows, tasks):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10)
    assert sizing.task_count(spark.range(rows)) == tasks


def test_range_partitioning_is_skipped_for_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)
    df = spark.range(1000).selectExpr("id", "least(id, 500) AS flooded")
    assert (
        sizing.range_partition_count(df, ["id"]),
        sizing.range_partition_count(df, ["flooded"]),
    ) == (10, 0)


@pytest.mark.parametrize("rows_per_task", [50, 5000])
def test_deduplication_by_date_keeps_latest_versions_under_skew(
    spark, monkeypatch, rows_per_task
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
    latest_rows = [observation(hour) for hour in range(100)]
    df = observations(
        spark, [*latest_rows, *(observation(7, load=load) for load in range(300))]
    )
    assert_rows_equal(newest_versions(df, by_date=True), latest_rows)


def test_hot_key_is_excluded_from_date_range_partitioning(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    row_counts, original = [], sizing.in_date_ranges
    monkeypatch.setattr(
        versions,
        "in_date_ranges",
        lambda df, tasks: row_counts.append(df.count()) or original(df, tasks),
    )
    input_df = observations(
        spark,
        [
            *map(observation, range(200)),
            *(observation(999, load=load) for load in range(50)),
        ],
    )
    assert (newest_versions(input_df, by_date=True).count(), row_counts) == (201, [200])


def test_screening_shuffles_full_rows_twice(run_as_large, awkward):
    actual, plans = run_as_large("publish_screened_observations", awkward)
    assert_tables_equal(
        actual, query(awkward, result_sql("publish_screened_observations"))
    )
    assert count_shuffles_with_column("weather_description", plans) == 2


@pytest.mark.parametrize("crowd", [0, 300])
def test_only_dense_areas_are_pre_aggregated(spark, run_as_large, tmp_path, crowd):
    sparse_sites = [(0.11 * step - 1, 10.0) for step in range(20)]
    sites = sparse_sites + [(0.0002 * step - 1, 10.1) for step in range(crowd)]
    readings = [
        observation(
            hour,
            latitude=latitude,
            longitude=longitude,
            temperature_c=(index * 7 + hour) % 23 * 0.9,
        )
        for index, (latitude, longitude) in enumerate(sites)
        for hour in (0, 0.5, 1, 24)
        if (index + at(hour).hour) % 5
    ]
    observations(spark, readings).write.parquet(
        str(tmp_path / "hourly_observations.parquet")
    )
    actual, plans = run_as_large("neighbour_temperature_check", str(tmp_path))
    assert actual.num_rows
    assert_tables_equal(
        actual, query(str(tmp_path), result_sql("neighbour_temperature_check"))
    )
    assert ("percentile_approx" in plans) == (crowd > outliers._MAX_SPARSE_SITES)


@pytest.mark.parametrize(
    "name",
    [
        "stuck_temperature_runs",
        "next_day_temperature",
        "reading_revisions",
        "country_month_rollup",
        "most_comfortable_hours",
        "dominant_daily_condition",
        "impute_apparent_temperature",
        "climate_clusters",
        "deduplicated_rainfall_ranking",
        "weekly_rainfall_ranks",
        "wind_distribution",
        "condition_outlook",
        "heat_spells",
    ],
)
def test_deduplication_sorts_range_partitions_not_input_splits(
    spark, run_as_large, name
):
    expected = all_plans()[name](spark, data_dir("sf0.001")).toArrow()
    actual, plans = run_as_large(name, data_dir("sf0.001"))
    assert_tables_equal(actual, expected)
    assert re.search(r"rangepartitioning\(city#.*, timestamp#.*, 7\)", plans)
    assert "row_number(), 1, Partial" not in plans


@pytest.mark.parametrize(
    "name",
    [
        "stuck_temperature_runs",
        "next_day_temperature",
        "condition_outlook",
        "heat_spells",
    ],
)
def test_city_shuffles_are_sized_by_row_count(run_as_large, name):
    _, plans = run_as_large(name, data_dir("sf0.001"))
    assert set(re.findall(r"hashpartitioning\(city#\d+, (\d+)\)", plans)) == {"7"}


def count_rows_per_task(df):
    """Count the streaming output rows written by each task, identified by its part file number."""
    task_ids_df = df.selectExpr(
        "regexp_extract(input_file_name(), 'part-([0-9]+)') AS writer"
    )
    return Counter(task_ids_df.toArrow()["writer"].to_pylist())


def test_week_of_streamed_records_is_balanced_across_cores(spark):
    deduplicated_df = all_plans()["stream_dedup_records"](spark, data_dir("sf0.001"))
    row_counts = count_rows_per_task(
        deduplicated_df.filter("weekofyear(timestamp) = 4")
    )
    assert len(row_counts) == 4 and max(row_counts.values()) < row_counts.total() / 3


def test_backlog_is_fully_processed_in_bounded_micro_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "_BATCH_BYTES_PER_CORE", 1)
    backlog_df = spark.range(30, numPartitions=3)
    landing_dir = str(tmp_path / "inbox")
    batch_sizes = []
    backlog_df.write.parquet(landing_dir)
    writer = runner.read_landing_stream(
        spark, landing_dir, backlog_df.schema
    ).writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.start(checkpointLocation=str(tmp_path / "checkpoint")).awaitTermination()
    assert batch_sizes == [10, 10, 10]


def test_date_partition_is_written_by_all_cores_without_splitting_responses(spark):
    loaded_df = all_plans()["stream_load_responses"](spark, data_dir("sf0.01")).filter(
        "date = DATE'2024-01-29'"
    )
    assert len(count_rows_per_task(loaded_df)) == 4
    files_df = loaded_df.selectExpr(
        "city", "ingested_at", "input_file_name() AS file"
    ).distinct()
    assert files_df.groupBy("city", "ingested_at").count().filter("count > 1").isEmpty()


def test_place_id_is_assigned_before_range_partitioning(spark, run_as_large, awkward):
    expected = all_plans()["rekey_by_place"](spark, awkward).drop("place_id").toArrow()
    actual, plans = run_as_large("rekey_by_place", awkward)
    assert_tables_equal(actual.drop_columns("place_id"), expected)
    assert re.search(r"rangepartitioning\(place_id#.*, timestamp#.*, 7\)", plans)
    assert count_shuffles_with_column("copies", plans) == 0


def test_compaction_shuffles_full_rows_once_each_for_load_and_rewrite(run_as_large):
    actual, plans = run_as_large("compact_observations", data_dir("sf0.01"))
    assert_tables_equal(
        actual, query(data_dir("sf0.01"), result_sql("compact_observations"))
    )
    assert count_shuffles_with_column("weather_description", plans) == 2


@pytest.mark.parametrize("city", ["Ash", None])
def test_hot_key_keeps_latest_version_unmodified(spark, monkeypatch, city):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 50)
    latest_row = observation(0, city, temperature_c=-0.0)
    older_rows = [
        observation(0, city, load, temperature_c=5.0, windspeed_kmh=3.0)
        for load in range(150)
    ]
    tied_rows = [
        observation(0, city, temperature_c=degrees) for degrees in (None, -1.0)
    ]
    other_rows = [
        observation(hour, name) for hour in range(1, 10) for name in ("Ash", None)
    ]
    result_df = newest_versions(
        observations(spark, [*older_rows, *[latest_row] * 150, *tied_rows, *other_rows])
    )
    assert_rows_equal(result_df, [latest_row, *other_rows])
    assert [
        math.copysign(1, degrees)
        for (degrees,) in collect_tuples(result_df, "temperature_c")
        if degrees == 0
    ] == [-1]
    assert re.search(
        r"rangepartitioning\(city#.*, timestamp#.*, 7\)", explain_plan(result_df)
    )


def test_skewed_rows_are_locally_deduplicated_and_balanced_without_sort(spark):
    skewed_df = spark.range(8000, numPartitions=4).selectExpr(
        "'Ash' AS city", "double(least(id, 2000)) AS temperature_c"
    )
    repartitioned_df = sizing.repartition_with_local_dedup(skewed_df, 8)
    assert "Sort" not in explain_plan(repartitioned_df)
    partition_sizes = Counter(
        collect_tuples(repartitioned_df.selectExpr("spark_partition_id()"))
    )
    assert (
        partition_sizes.total() == 2003
        and len(partition_sizes) == 8
        and max(partition_sizes.values()) < 300
    )


@pytest.fixture(scope="module")
def flooded(spark, tmp_path_factory):
    """Write a skewed dataset in which 70% of the rows are versions or duplicates of one city-hour."""

    def make_reading(hour, city, load):
        seed = hour + 7 * city + 3 * load
        return observation(
            hour,
            f"Town {city}",
            1000 + load,
            temperature_c=seed % 17 + 2.5 * city,
            apparent_temperature_c=seed % 19 + 2.5 * city if seed % 11 else None,
            relative_humidity_pct=40.0 + seed % 50,
            precipitation=seed % 4 / 10,
            windspeed_kmh=seed % 31 * 1.5,
        )

    base_rows = [
        make_reading(hour, city, load)
        for hour in range(0, 250, 10)
        for city in range(6)
        for load in range(2)
    ]
    hot_key_rows = [make_reading(100, 0, min(load, 300)) for load in range(700)]
    folder = tmp_path_factory.mktemp("flooded")
    observations(spark, base_rows + hot_key_rows).write.parquet(
        str(folder / "hourly_observations.parquet")
    )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "country_month_rollup",
        "most_comfortable_hours",
        "dominant_daily_condition",
        "impute_apparent_temperature",
        "climate_clusters",
        "deduplicated_rainfall_ranking",
        "weekly_rainfall_ranks",
        "wind_distribution",
    ],
)
def test_hot_key_is_split_and_other_keys_stay_range_partitioned(
    spark, run_as_large, flooded, name
):
    expected = all_plans()[name](spark, flooded).toArrow()
    actual, plans = run_as_large(name, flooded)
    assert actual.num_rows
    assert_tables_equal(actual, expected)
    assert re.search(r"rangepartitioning\(city#.*, timestamp#.*, 7\)", plans)
    assert re.search(r"hashpartitioning\(_lot#\w+, 7\)", plans)


@pytest.fixture(scope="module")
def many_files(spark, tmp_path_factory):
    """Write a dataset with two loads of 56 hours for six cities, split across 28 files."""

    def make_reading(hour, city, load):
        seed = hour + 7 * city + 3 * load
        return observation(
            hour,
            f"Town {city}",
            1000 + load,
            temperature_c=seed // 8 % 5 + 2.5 * city + (0 if seed % 23 else 20),
            apparent_temperature_c=seed % 19 + 6.5 * city if seed % 11 else None,
            relative_humidity_pct=40.0 + seed % 50,
            precipitation=seed % 4 / 10,
            windspeed_kmh=seed % 31 * 1.5,
        )

    rows = [
        make_reading(hour, city, load)
        for hour in range(540, 596)
        for city in range(6)
        for load in range(2)
    ]
    folder = tmp_path_factory.mktemp("many_files")
    writer = observations(spark, rows).coalesce(1).write.option("maxRecordsPerFile", 24)
    writer.parquet(str(folder / "hourly_observations.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "interpolate_temperature",
        "stuck_temperature_runs",
        "temperature_spikes",
        "heat_spells",
        "rain_events",
        "peak_rolling_rainfall",
        "daily_temperature_anomalies",
        "hottest_hours_per_city",
        "country_month_rollup",
        "diurnal_cycle_fit",
        "unusual_weather_days",
        "condition_outlook",
        "rain_next_hour",
        "next_day_temperature",
        "most_comfortable_hours",
        "dominant_daily_condition",
        "impute_apparent_temperature",
        "climate_clusters",
        "deduplicated_rainfall_ranking",
        "weekly_rainfall_ranks",
        "wind_distribution",
    ],
)
def test_scans_and_downstream_shuffles_are_sized_by_row_count(
    spark, run_as_large, monkeypatch, many_files, name
):
    def range_partition_with_split_check(df, *args):
        within_limit = (
            f"monotonically_increasing_id() % {2**33} < {1.25 * sizing.ROWS_PER_TASK}"
        )
        return sizing.in_ranges(
            df.filter(
                f"assert_true({within_limit}, 'a task scans too many rows') IS NULL"
            ),
            *args,
        )

    expected = all_plans()[name](spark, many_files).toArrow()
    original_conf = spark.conf.getAll
    monkeypatch.setattr(versions, "in_ranges", range_partition_with_split_check)
    actual, plans = run_as_large(name, many_files)
    assert_tables_equal(actual, expected)
    assert set(
        re.findall(r"(?:hash|range)partitioning\(.*, (\d+)\), [A-Z]", plans)
    ) == {"7"}
    assert spark.conf.getAll == original_conf
