"""End-to-end pipelines, from each run's city list to stored observations or a CSV preview."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger.loading import geocode_cache, intake, run_log
from skyledger.loading.runs import fetch_together, load_runs, preview_runs
from skyledger.loading.updates import run_incremental_update
from skyledger.operators import ingest
from skyledger.operators.cleaning import to_observations
from skyledger.operators.responses import judge_payloads
from skyledger.scratch import scratch_folder
from skyledger.session import get_setting
from skyledger.sources.datasets import read_dataset, read_observations, read_raw_records
from skyledger.sources.previews import read_previews, write_previews
from skyledger.sources.services import (
    LiveServices,
    RecordedServices,
    fetch_run_responses,
    configured_throttle,
    configured_urls,
)
from skyledger.sources.tables import Warehouse


def _stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    fetch_result = fetch_run_responses(
        read_dataset(spark, data_dir, "fetch_runs"), RecordedServices(spark, data_dir)
    )
    return ingest.stage_counts(judge_payloads(fetch_result.requests))


def run_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch, clean and append hourly records for all non-dry runs, and return the observations table."""
    warehouse = Warehouse.trial(spark)
    load_runs(
        read_dataset(spark, data_dir, "fetch_runs"),
        RecordedServices(spark, data_dir),
        warehouse,
    )
    return warehouse.observations().read()


def run_dry_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV preview of the rows each dry run would load, then read the previews back."""
    preview_dir = scratch_folder(spark, "previews")
    preview_runs(
        read_dataset(spark, data_dir, "fetch_runs"),
        RecordedServices(spark, data_dir),
        preview_dir,
    )
    return read_previews(spark, preview_dir)


def run_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay non-dry runs as scheduled incremental loads, and report what each cached, fetched and appended."""
    warehouse = Warehouse.trial(spark)
    warehouse.observations().append(read_observations(spark, data_dir))
    runs, known_cities = (
        read_dataset(spark, data_dir, name) for name in ("fetch_runs", "known_cities")
    )
    geocode_cache.import_known_cities(geocode_cache.open_cache(warehouse), known_cities)
    return run_incremental_update(
        runs, RecordedServices(spark, data_dir), warehouse
    ).runs


def run_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or preview every run, and return each city's logged outcome, row count and missing readings."""
    runs = read_dataset(spark, data_dir, "fetch_runs")
    services = RecordedServices(spark, data_dir)
    log_dir = scratch_folder(spark, "log")
    write_log = partial(run_log.deliver, folder=log_dir)
    with fetch_together(runs, services, write_log) as shared_fetch:
        load_runs(runs, shared_fetch, Warehouse.trial(spark))
        preview_runs(runs, shared_fetch, scratch_folder(spark, "previews"))
    return run_log.read_city_reports(spark, log_dir)


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's city and row counts per stage, its outcome, and the table's row count after the run."""
    return ingest.with_table_rows(_stage_counts(spark, data_dir)).drop("started_at")


def fetch_live_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch and land geocoding and weather responses for all runs in parallel, and return each request's outcome.

    The live services are called only if ``spark.skyledger.geocode.url`` and ``spark.skyledger.weather.url`` are
    set. Otherwise the attempts recorded in ``data_dir`` are replayed. The ``source`` column shows which was used.
    Live attempts are written to the ``spark.skyledger.landing`` directory, so an interrupted job can resume.
    Without that setting they are kept only for the lifetime of the application.
    """
    urls = configured_urls(spark)
    landing_dir = get_setting(spark, "landing") or scratch_folder(spark, "landing")
    services = (
        LiveServices(urls, landing_dir, **configured_throttle(spark))
        if urls
        else RecordedServices(spark, data_dir)
    )
    outcomes_table = intake.fetch_and_land(
        Warehouse.trial(spark), read_dataset(spark, data_dir, "fetch_runs"), services
    )
    return outcomes_table.read().selectExpr(
        f"'{'live' if urls else 'recorded'}' AS source", "*"
    )


def empty_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that write nothing because they fetched no records, or none with a parseable timestamp."""
    empty_runs = _stage_counts(spark, data_dir).filter("transformed_rows = 0")
    return empty_runs.select(
        "run_id", "cities_requested", "fetched_rows", "outcome", "exit_code"
    )


def csv_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each pending batch of raw records and write it as a CSV preview, then read the previews back."""
    preview_dir = scratch_folder(spark, "previews")
    observations = to_observations(
        read_raw_records(spark, data_dir), "fetched_at", keep=("batch_id",)
    )
    write_previews(observations, preview_dir, per="batch_id")
    return read_previews(spark, preview_dir, per="batch_id").drop("batch_id")
