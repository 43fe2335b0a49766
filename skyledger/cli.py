"""The command line: ``python -m skyledger <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from skyledger.loading import derived, maintenance
from skyledger.loading.runs import NothingFetchedError, create_run, run_once
from skyledger.loading.updates import run_incremental_update
from skyledger.operators.planning import DEFAULT_CITIES, DEFAULT_DAYS_BACK
from skyledger.operators.reports import standard_reports
from skyledger.operators.versions import newest_versions
from skyledger.plans import all_plans
from skyledger.schemas import BATCHED_RECORD_SCHEMA
from skyledger.session import build_session, get_setting, temporary_settings
from skyledger.sources.services import LiveServices, configured_throttle
from skyledger.sources.tables import DEFAULT_NAMESPACE, OBSERVATIONS_TABLE, Warehouse
from skyledger.streaming import records, runner

log = logging.getLogger(__name__)

Options = argparse.Namespace

_RECORD_STREAM_TRANSFORMS = {
    "record_versions": records.new_or_revised_records,
    "keyed_observations": records.keyed_observations,
    "current_conditions": records.current_conditions,
    "daily_digest": records.daily_digest,
    "sliding_rainfall": records.sliding_rainfall,
    "heat_alerts": records.heat_alerts,
}

_REQUIRED = object()

# Options that a setting spark.skyledger.<name> stands in for: the name, its type, and what holds without either.
_SETTINGS = {
    "warehouse": ("warehouse", str, _REQUIRED),
    "namespace": ("namespace", str, DEFAULT_NAMESPACE),
    "table": ("table", str, OBSERVATIONS_TABLE),
    "cities": ("cities", str, None),
    "days": ("days", int, DEFAULT_DAYS_BACK),
    "geocode_url": ("geocode.url", str, _REQUIRED),
    "weather_url": ("weather.url", str, _REQUIRED),
    "landing": ("landing", str, _REQUIRED),
    "previews": ("previews", str, "previews"),
}


class _UsageError(ValueError):
    """The options and settings together do not make a command."""


def _get_session(options: Options) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _read_config(path: str | None) -> dict[str, str]:
    lines = (
        (line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines())
        if path
        else ()
    )
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {
        f"spark.skyledger.{name.strip()}": value.strip() for name, _, value in pairs
    }


def _apply_settings(options: Options) -> None:
    for option, (name, kind, default) in _SETTINGS.items():
        if option in options and getattr(options, option) is None:
            value = get_setting(_get_session(options), name)
            if value is None and default is _REQUIRED:
                raise _UsageError(
                    f"give --{option.replace('_', '-')} or set spark.skyledger.{name}"
                )
            setattr(options, option, default if value is None else kind(value))


def _get_warehouse(options: Options) -> Warehouse:
    return Warehouse(
        _get_session(options), options.warehouse, options.namespace, options.table
    )


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=40)


def _build_services(options: Options) -> LiveServices:
    urls = {"geocode": options.geocode_url, "weather": options.weather_url}
    return LiveServices(
        urls, options.landing, **configured_throttle(_get_session(options))
    )


def _run(options: Options) -> None:
    """Fetch the cities' hours from the live services, then load or preview them."""
    report = run_once(
        _build_services(options),
        _get_warehouse(options),
        options.cities,
        options.days,
        options.dry_run,
        preview_folder=options.previews,
        log_folder=options.landing,
        run_id=options.run_id,
    )
    report.runs.show(truncate=False)


def _update(options: Options) -> None:
    """Like run, but geocode only unknown names and fetch only the hours that are not stored yet."""
    warehouse = _get_warehouse(options)
    run = create_run(
        warehouse.spark, options.cities, options.days, run_id=options.run_id
    )
    update = run_incremental_update(run, _build_services(options), warehouse)
    update.appended.groupBy("city").count().orderBy("city").show(truncate=40)
    update.runs.show()
    if update.runs.first().exit_code:
        raise NothingFetchedError("every request that the update made has failed")


def _stream(options: Options) -> None:
    """Keep a table current from the raw records that land in a folder."""
    warehouse = _get_warehouse(options)
    define_job = _RECORD_STREAM_TRANSFORMS[options.name]
    bounds = {"horizon": options.horizon} if options.horizon else {}
    if bounds and "horizon" not in signature(define_job).parameters:
        raise _UsageError(
            f"{options.name} keeps no state by time, so it takes no --horizon"
        )
    job = define_job(
        warehouse,
        runner.read_landing_stream(
            warehouse.spark, options.inbox, BATCHED_RECORD_SCHEMA
        ),
        **bounds,
    )
    log.info("keeping %s current", job.table.name)
    runner.start(job, options.checkpoint, options.every).awaitTermination()


def _report(options: Options) -> None:
    """Show or save one of the standard reports."""
    stored = _get_warehouse(options).observations(for_writing=False).read()
    report = standard_reports(options.as_of)[options.name]
    _write_or_show(
        report(newest_versions(stored) if options.latest else stored), options
    )


def _publish(options: Options) -> None:
    """Store all standard reports as tables, and refresh the daily rollup."""
    warehouse = _get_warehouse(options)
    snapshot = warehouse.observations(for_writing=False).snapshot()
    log.info(
        "published %s",
        ", ".join(derived.publish_reports(warehouse, snapshot, options.as_of)),
    )
    log.info("refreshed %s", derived.refresh_daily_rollup(warehouse, snapshot).name)


def _compact(options: Options) -> None:
    """Drop superseded rows from the dates that runs no longer send."""
    dates = maintenance.compact_settled_dates(
        _get_warehouse(options).observations(), options.as_of
    )
    log.info("rewrote %d date(s)", len(dates))


def _retired(options: Options) -> None:
    """List the folders that rewrites have retired, one to a line, for a retention job to clear."""
    for folder in _get_warehouse(options).superseded_folders():
        print(folder)


def _plans(options: Options) -> None:
    """List the plans that can be run over a data folder."""
    print(
        "\n".join(
            f"{name:32}{plan.__doc__.splitlines()[0]}"
            for name, plan in sorted(all_plans().items())
        )
    )


def _plan(options: Options) -> None:
    """Run a plan over a data folder."""
    _write_or_show(
        all_plans()[options.name](_get_session(options), options.data_dir), options
    )


def _build_parser() -> argparse.ArgumentParser:
    stored, fetched, dated, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument("--warehouse", help="folder that holds the tables")
    stored.add_argument(
        "--namespace", help=f"their namespace (default: {DEFAULT_NAMESPACE})"
    )
    stored.add_argument(
        "--table", help=f"the table of observations (default: {OBSERVATIONS_TABLE})"
    )
    fetched.add_argument(
        "--cities",
        help=f"names separated by commas (default: {','.join(DEFAULT_CITIES)})",
    )
    fetched.add_argument(
        "--days", type=int, help=f"days to look back (default: {DEFAULT_DAYS_BACK})"
    )
    fetched.add_argument("--geocode-url", help="address of the geocoder's search")
    fetched.add_argument("--weather-url", help="address of the hourly weather service")
    fetched.add_argument(
        "--landing",
        help="folder in which runs, their HTTP attempts and their reports are logged",
    )
    fetched.add_argument(
        "--run-id",
        type=int,
        help="id of an earlier run, to reuse the answers that it landed",
    )
    dated.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day to take for today (default: today in UTC)",
    )
    shown.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
    )
    shown.add_argument(
        "--output",
        help="a new folder to write all rows to as Parquet, instead of printing",
    )

    parser = argparse.ArgumentParser(
        prog="skyledger", description="Hourly weather on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*] (default: as Spark is configured)",
    )
    parser.add_argument(
        "--config",
        help="file of name = value lines, each setting spark.skyledger.<name>",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[Options], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    run = command(_run, stored, fetched)
    run.add_argument(
        "--dry-run", action="store_true", help="write a CSV preview and load nothing"
    )
    run.add_argument("--previews", help="folder for previews (default: previews)")
    command(_update, stored, fetched)
    stream = command(_stream, stored)
    stream.add_argument(
        "name", choices=_RECORD_STREAM_TRANSFORMS, help="the table to keep"
    )
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files of raw records land",
    )
    stream.add_argument(
        "--checkpoint",
        required=True,
        help="folder in which the stream keeps its progress",
    )
    stream.add_argument(
        "--every", help="interval such as '5 minutes' (default: stop once caught up)"
    )
    stream.add_argument(
        "--horizon",
        help="forget state and ignore input older than, say, '70 days' (default: never)",
    )
    report = command(_report, stored, dated, shown)
    report.add_argument("name", choices=standard_reports())
    report.add_argument(
        "--latest",
        action="store_true",
        help="count each city-hour once, in its newest version",
    )
    command(_publish, stored, dated)
    command(_compact, stored, dated)
    command(_retired, stored)
    command(_plans)
    plan = command(_plan, shown)
    plan.add_argument(
        "name", choices=all_plans(), metavar="name", help="a name that 'plans' lists"
    )
    plan.add_argument("data_dir", help="folder with the <dataset>.parquet files")
    return parser


def _execute_command(options: Options) -> None:
    if options.action is _plans:
        _plans(options)
        return
    with temporary_settings(_get_session(options), _read_config(options.config)):
        _apply_settings(options)
        options.action(options)


def main(arguments: Sequence[str] | None = None) -> int:
    """Carry out a command. The exit code is 1 for a run or update that needed hours and got none."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    try:
        _execute_command(options)
    except _UsageError as mistake:
        parser.error(str(mistake))
    except NothingFetchedError as failure:
        log.error("%s", failure)
        return 1
    return 0
