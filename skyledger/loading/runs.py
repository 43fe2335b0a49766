"""End-to-end pipeline: fetch weather for lists of cities, then load it or write a CSV preview."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger import folders
from skyledger.functions.clock import utc_now
from skyledger.functions.sql import create_single_row_df
from skyledger.loading import run_log
from skyledger.operators.cleaning import to_observations
from skyledger.operators.ingest import city_report, stage_counts
from skyledger.operators.responses import (
    count_hours,
    parse_bodies,
    explode_hourly_arrays,
)
from skyledger.schemas import RUN_SCHEMA
from skyledger.scratch import cached, materialize
from skyledger.sources.previews import write_previews
from skyledger.sources.services import Services, fetch_run_responses
from skyledger.sources.tables import Warehouse

log = logging.getLogger(__name__)

Listener = Callable[[DataFrame], None]


class NothingFetchedError(RuntimeError):
    """Raised when a run fetches no hourly data for any of its cities."""


@dataclass(frozen=True)
class RunReport:
    """Run metrics: one row per run in ``runs``, plus totals. ``table_rows`` is set after a load."""

    runs: DataFrame
    failed_runs: int
    fetched_rows: int
    transformed_rows: int
    table_rows: int | None = None


class FetchResult(NamedTuple):
    """The per-run ``counts`` of a fetch, and its requests with their ``parsed`` weather response bodies."""

    counts: DataFrame
    parsed: DataFrame


@contextmanager
def fetch_together(
    runs: DataFrame, services: Services, report_to: Listener | None = None
) -> Iterator[FetchResult]:
    """Fetch real and dry runs, reading each service's responses once, and pass the per-city report to ``report_to``.

    Within the ``with`` block, ``load_runs`` and ``preview_runs`` accept the result as their ``services`` argument.
    """
    responses = fetch_run_responses(runs, services)
    # Cache the geocoding responses only when reporting, since nothing else reuses them.
    maybe_cached = cached if report_to else nullcontext
    with maybe_cached(responses.geocodings) as geocodings, cached(
        parse_bodies(responses.requests).drop("body")
    ) as parsed_df:
        if report_to:
            report_to(city_report(parsed_df, geocodings))
        yield FetchResult(
            materialize(stage_counts(count_hours(parsed_df), "dry_run")), parsed_df
        )


def _build_run_report(counts: DataFrame) -> RunReport:
    total_exprs = (
        f"coalesce(sum({name}), 0)"
        for name in ("exit_code", "fetched_rows", "transformed_rows")
    )
    report = RunReport(counts, *counts.selectExpr(*total_exprs).first())
    log.info(
        "fetched %d rows, of which %d survive cleaning",
        report.fetched_rows,
        report.transformed_rows,
    )
    if report.failed_runs:
        log.warning("%d run(s) failed because they fetched nothing", report.failed_runs)
    return report


@contextmanager
def _fetch_observations(
    runs: DataFrame,
    which: str,
    services: Services | FetchResult,
    report_to: Listener | None,
) -> Iterator[tuple[RunReport, DataFrame]]:
    """Yield the report and observations for runs matching the predicate ``which``, parsing each weather body once."""
    is_prefetched = isinstance(services, FetchResult)
    if is_prefetched and report_to:
        raise ValueError(
            "a shared fetch reports to the listener given to fetch_together"
        )
    with (
        nullcontext(services)
        if is_prefetched
        else fetch_together(runs.filter(which), services, report_to)
    ) as result:
        report = _build_run_report(result.counts.filter(which).drop("dry_run"))
        yield report, to_observations(
            explode_hourly_arrays(result.parsed.filter(which)),
            "started_at",
            keep=("run_id",),
        )


def load_runs(
    runs: DataFrame,
    services: Services | FetchResult,
    warehouse: Warehouse,
    report_to: Listener | None = None,
) -> RunReport:
    """Fetch, clean and append the observations of all runs in one batch, excluding dry runs.

    A failed city or run adds no rows and does not block the others. If there is nothing to
    write, the warehouse is not touched. ``report_to`` is called with the per-city report.
    """
    with _fetch_observations(runs, "NOT dry_run", services, report_to) as (
        report,
        observations,
    ):
        if not report.transformed_rows:
            return report
        table = warehouse.observations()
        table.append(observations)
    report = replace(report, table_rows=table.row_count())
    log.info("%s now holds %d rows", table.name, report.table_rows)
    return report


def preview_runs(
    runs: DataFrame,
    services: Services | FetchResult,
    preview_folder: str,
    report_to: Listener | None = None,
) -> RunReport:
    """Fetch and clean the observations of all dry runs, and write them as CSV previews instead of loading them.

    A rerun overwrites its previous preview, even if the new result is empty.
    """
    with _fetch_observations(runs, "dry_run", services, report_to) as (
        report,
        observations,
    ):
        folder_exists = folders.exists(runs.sparkSession, preview_folder)
        if report.transformed_rows or folder_exists:
            empty_runs = (
                report.runs.filter("transformed_rows = 0") if folder_exists else None
            )
            log.info(
                "previews written to %s",
                write_previews(observations, preview_folder, blank=empty_runs),
            )
    return report


def create_run(
    spark: SparkSession,
    cities: str | None = None,
    days_back: int | None = None,
    dry_run: bool = False,
    started_at: datetime | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Create a single-row run DataFrame for a comma-separated list of ``cities``.

    ``started_at`` is the UTC start time and defaults to now. ``run_id`` defaults to that time in epoch
    microseconds; passing an earlier run's id reuses its landed responses.
    """
    started_at = started_at or utc_now()
    if run_id is None:
        run_id = (started_at - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return create_single_row_df(
        spark, RUN_SCHEMA, run_id, started_at, cities, days_back, dry_run
    )


def run_once(
    services: Services,
    warehouse: Warehouse,
    cities: str | None = None,
    days_back: int | None = None,
    dry_run: bool = False,
    *,
    preview_folder: str = "previews",
    log_folder: str | None = None,
    started_at: datetime | None = None,
    run_id: int | None = None,
) -> RunReport:
    """Load or preview a single run built by ``create_run``, and raise if no city returns hourly data.

    Both modes warn about skipped cities and missing readings, and append the report to ``log_folder`` if given.
    """
    run = create_run(warehouse.spark, cities, days_back, dry_run, started_at, run_id)
    listener = partial(run_log.deliver, folder=log_folder)
    report = (
        preview_runs(run, services, preview_folder, listener)
        if dry_run
        else load_runs(run, services, warehouse, listener)
    )
    if report.failed_runs:
        raise NothingFetchedError("the run fetched no hours for any of its cities")
    return report
