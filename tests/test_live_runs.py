"""End-to-end tests for live fetching. Services and responses are mocked, so no real HTTP requests are made."""

import io
import json
import re
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest

from skyledger import cli
from skyledger.loading import geocode_cache, run_log
from skyledger.loading.appends import open_watermarks
from skyledger.loading.runs import NothingFetchedError, create_run, run_once
from skyledger.loading.updates import run_incremental_update
from skyledger.plans import fetching
from skyledger.plans import runs as run_plans
from skyledger.schemas import KNOWN_CITY_SCHEMA, RUN_SCHEMA
from skyledger.session import temporary_settings
from skyledger.sources import http_client
from skyledger.sources.previews import read_previews
from skyledger.sources.services import LiveServices
from tests.support import assert_rows_equal, at, make_dataframe, collect_tuples

URLS = {
    "geocode": "https://geocoder.invalid/search",
    "weather": "https://weather.invalid/hourly?plan=free",
}


def make_mock_transport(call_log: Path):
    """Build a mock transport that logs each URL to ``call_log``. The city name determines the geocoding outcome."""

    def get(url, timeout):
        assert timeout == 30
        with call_log.open("a") as log:
            log.write(url + "\n")
        params = dict(parse_qsl(urlsplit(url).query, keep_blank_values=True))
        if "latitude" in params:
            times = [
                f"{params['start_date']}T00:00",
                f"{params['end_date']}T23:00",
                "soon",
            ]
            return 200, json.dumps(
                {"hourly": {"time": times, "temperature_2m": [20.5, 21, 22]}}
            )
        name = params["name"]
        call_count = call_log.read_text().splitlines().count(url)
        if name == "Flaky" and call_count < 3:
            raise (
                TimeoutError if call_count == 1 else URLError(ConnectionRefusedError())
            )
        status = {"Down": 503, "Refused": 429}.get(name, 200)
        return status, json.dumps(
            {
                "results": [
                    {"name": name.upper(), "latitude": 0.0005, "longitude": len(name)}
                ]
            }
        )

    return get


@pytest.fixture
def calls(tmp_path):
    return tmp_path / "calls.txt"


@pytest.fixture
def pauses():
    return []


@pytest.fixture
def offline(calls, pauses):
    return partial(
        LiveServices, transport=make_mock_transport(calls), sleep=pauses.append
    )


@pytest.fixture
def services(offline, tmp_path):
    return offline(URLS, str(tmp_path / "landing"))


def test_run_retries_skips_failed_cities_and_appends(
    services, warehouse, calls, pauses
):
    report = run_once(
        services, warehouse, "São & Co, Flaky,Down,Refused", 2, started_at=at(60)
    )

    assert (
        report.fetched_rows,
        report.transformed_rows,
        report.table_rows,
        report.failed_runs,
    ) == (6, 4, 4, 0)
    assert collect_tuples(
        report.runs, "cities_requested", "cities_fetched", "outcome"
    ) == [(4, 2, "loaded")]
    assert sorted(
        collect_tuples(
            warehouse.observations().read(),
            "city",
            "country",
            "timestamp",
            "ingested_at",
        )
    ) == [
        (city, "unknown", at(hour), at(60))
        for city in ("FLAKY", "SÃO & CO")
        for hour in (0, 71)
    ]
    log = calls.read_text()
    assert [
        log.count(f"name={name}")
        for name in ("S%C3%A3o+%26+Co", "Flaky", "Down", "Refused")
    ] == [1, 3, 3, 1]
    assert "&count=1&language=en&format=json" in log
    assert "?plan=free&latitude=0.0005&longitude=5&hourly=temperature_2m%2C" in log
    assert (
        "&start_date=2024-01-01&end_date=2024-01-03&timezone=auto&timeformat=iso8601"
        in log
    )
    assert pauses == [5, 10]


def test_rerun_reuses_landed_responses_and_appends_again(services, warehouse, calls):
    run_once(services, warehouse, "Ash,Down", started_at=at(0))
    initial_log = calls.read_text()
    assert run_once(services, warehouse, "Ash,Down", started_at=at(0)).table_rows == 4
    assert calls.read_text() == initial_log


@pytest.mark.parametrize("dry_run", [False, True])
def test_empty_fetch_fails_without_writing(
    spark, services, warehouse, tmp_path, dry_run
):
    with pytest.raises(NothingFetchedError):
        run_once(
            services,
            warehouse,
            "Refused",
            dry_run=dry_run,
            preview_folder=str(tmp_path / "previews"),
        )
    assert not spark.catalog.databaseExists(warehouse.namespace)
    assert not (tmp_path / "previews").exists()


def test_dry_run_writes_preview_without_creating_tables(
    spark, services, warehouse, tmp_path
):
    for _ in range(2):
        run_once(
            services,
            warehouse,
            dry_run=True,
            preview_folder=str(tmp_path / "previews"),
            run_id=7,
        )
    assert (
        collect_tuples(read_previews(spark, str(tmp_path / "previews")), "run_id")
        == [(7,)] * 10
    )
    assert not spark.catalog.databaseExists(warehouse.namespace)


def test_geocode_refresh_requests_only_cache_misses(spark, services, warehouse, calls):
    cache = geocode_cache.open_cache(warehouse)
    known_cities = [
        ("Ash", "Old Ash", None, 1.0, 1.0, at(0)),
        ("Ash", "New Ash", None, 2.0, 2.0, at(1)),
    ]
    for run_id in (1, 2):
        geocode_cache.import_known_cities(
            cache, make_dataframe(spark, KNOWN_CITY_SCHEMA, known_cities)
        )
        geocode_cache.refresh_cache(
            cache,
            make_dataframe(
                spark, RUN_SCHEMA, [(run_id, at(9), "Ash,ash,Refused", 1, False)]
            ),
            services,
        )

    assert sorted(collect_tuples(cache.read(), "city_query", "city", "cached_at")) == [
        ("Ash", "New Ash", at(1)),
        ("ash", "ASH", at(9)),
    ]
    assert [
        calls.read_text().count(f"name={name}") for name in ("Ash", "ash", "Refused")
    ] == [0, 1, 2]


def test_incremental_update_fetches_only_dates_after_watermark(
    spark, services, warehouse, calls
):
    def run_update(hour):
        return run_incremental_update(
            create_run(spark, "Ash,Ash", 5, started_at=at(hour)), services, warehouse
        )

    first_update = run_update(5 * 24)
    assert_rows_equal(first_update.runs.drop("run_id"), [(1, 0, 2, 0, 2, 0)])
    assert_rows_equal(
        first_update.appended.select("city", "timestamp"),
        [("ASH", at(0)), ("ASH", at(5 * 24 + 23))],
    )
    initial_log = calls.read_text()
    assert_rows_equal(run_update(5 * 24 + 1).runs.drop("run_id"), [(0, 2, 0, 0, 0, 0)])
    assert calls.read_text() == initial_log

    assert collect_tuples(run_update(7 * 24).runs, "appended_rows") == [(2,)]
    assert_rows_equal(open_watermarks(warehouse).read(), [("ASH", at(7 * 24 + 23))])
    assert warehouse.observations().read().count() == 4
    later_calls = calls.read_text().removeprefix(initial_log).splitlines()
    assert later_calls and all(
        "start_date=2024-01-07&end_date=2024-01-08" in call for call in later_calls
    )


def test_geocode_requests_are_deduplicated(spark, services, warehouse, calls):
    runs_df = make_dataframe(
        spark,
        RUN_SCHEMA,
        [(run_id, at(run_id), ",".join(["Ash"] * 10), 1, False) for run_id in range(5)],
    )
    added_df = geocode_cache.refresh_cache(
        geocode_cache.open_cache(warehouse), runs_df, services
    )
    assert collect_tuples(added_df, "run_id", "list_position", "city") == [
        (0, 0, "ASH")
    ]
    assert len(calls.read_text().splitlines()) == 1


def test_restart_after_crash_repeats_at_most_one_batch(spark, services, calls):
    requests_df = spark.range(24).selectExpr(
        "1L AS run_id", "int(id) AS list_position", "concat('Town', id) AS name"
    )
    batched_services = replace(services, tasks=1, threads=1, calls_per_task=6)
    base_transport = services.transport

    def crash_after_call_limit(url, timeout):
        if calls.exists() and len(calls.read_text().splitlines()) >= 20:
            raise RuntimeError("power cut")
        return base_transport(url, timeout)

    with pytest.raises(Exception, match="power cut"):
        replace(batched_services, transport=crash_after_call_limit).attempts(
            "geocode", requests_df
        )
    assert sorted(
        collect_tuples(
            batched_services.attempts("geocode", requests_df), "list_position"
        )
    ) == [(position,) for position in range(24)]
    repeated_urls = [
        [url]
        for url, count in Counter(calls.read_text().splitlines()).items()
        if count > 1
    ]
    assert (
        make_dataframe(spark, "url string", repeated_urls)
        .selectExpr("pmod(xxhash64(url), 4) AS wave")
        .distinct()
        .count()
        <= 1
    )


def test_empty_dry_run_overwrites_its_previous_preview(
    spark, services, warehouse, tmp_path
):
    def respond_with_invalid_timestamp(url, timeout):
        return (
            200,
            '{"results": [{"name": "Ash", "latitude": 1, "longitude": 2}], "hourly": {"time": ["soon"]}}',
        )

    run_preview = partial(
        run_once,
        warehouse=warehouse,
        cities="Ash",
        dry_run=True,
        preview_folder=str(tmp_path / "csv"),
    )
    for run_id in (7, 8):
        run_preview(services, run_id=run_id)
    rerun_report = run_preview(
        replace(
            services,
            data_dir=str(tmp_path / "anew"),
            transport=respond_with_invalid_timestamp,
        ),
        run_id=7,
    )
    assert collect_tuples(rerun_report.runs, "outcome", "transformed_rows") == [
        ("previewed", 0)
    ]
    assert (
        collect_tuples(read_previews(spark, str(tmp_path / "csv")), "run_id")
        == [(8,)] * 2
    )


def test_cli_reads_config_file_and_reports_skipped_data(
    spark, offline, warehouse, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(cli, "LiveServices", services_spy := Mock(wraps=offline))
    landing_dir = str(tmp_path / "landing")
    settings = {
        "warehouse": warehouse.location,
        "namespace": warehouse.namespace,
        "table": "hours",
        "landing": landing_dir,
    }
    settings |= {f"{name}.url": url for name, url in URLS.items()} | {
        "cities": "Ash,Refused",
        "fetch.tasks": 2,
    }
    (tmp_path / "config").write_text(
        "# Nightly\n"
        + "".join(f"{name} = {value}\n" for name, value in settings.items())
    )
    config_args = ["--config", str(tmp_path / "config")]

    assert cli.main([*config_args, "run"]) == 0
    assert services_spy.call_args.kwargs == {"tasks": 2}
    assert spark.table(f"{warehouse.namespace}.hours").count() == 2
    for warning in (
        "'Refused' (geocode_failed)",
        "dropped 1 row",
        "2 of windspeed_10m",
    ):
        assert warning in caplog.text
    assert collect_tuples(
        fetching.skipped_cities(spark, landing_dir), "city_query", "failed_stage"
    ) == [("Refused", "geocode")]

    assert [
        cli.main([*config_args, command, "--cities", "Refused"])
        for command in ("run", "update")
    ] == [1, 1]
    outcomes = collect_tuples(
        run_log.read_city_reports(spark, landing_dir), "outcome", "fetched_rows"
    )
    assert sorted(outcomes) == [("geocode_failed", 0), ("geocode_failed", 0), ("ok", 3)]
    with pytest.raises(SystemExit):
        cli.main(["run"])


def test_plan_fetches_live_when_urls_are_configured(
    spark, offline, tmp_path, monkeypatch
):
    monkeypatch.setattr(run_plans, "LiveServices", offline)
    make_dataframe(spark, RUN_SCHEMA, [(1, at(0), "Ash,Down", 0, False)]).write.parquet(
        str(tmp_path / "fetch_runs.parquet")
    )
    settings = {
        f"spark.skyledger.{endpoint}.url": url for endpoint, url in URLS.items()
    }
    with temporary_settings(
        spark, {**settings, "spark.skyledger.landing": str(tmp_path / "kept")}
    ):
        outcomes_df = run_plans.fetch_live_weather(spark, str(tmp_path))
    assert (tmp_path / "kept" / "weather_responses.parquet").exists()
    assert sorted(
        collect_tuples(
            outcomes_df, "source", "endpoint", "list_position", "attempts", "outcome"
        )
    ) == [
        ("live", "geocode", 0, 1, "ok"),
        ("live", "geocode", 1, 3, "exhausted"),
        ("live", "weather", 0, 1, "ok"),
    ]


def test_cli_end_to_end(spark, offline, warehouse, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "LiveServices", offline)
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--namespace",
        warehouse.namespace,
    ]
    run_args = [
        "run",
        *warehouse_args,
        "--geocode-url",
        URLS["geocode"],
        "--weather-url",
        URLS["weather"],
    ]
    run_args += ["--landing", str(tmp_path / "landing"), "--days", "30"]

    assert [
        cli.main([*run_args, "--cities", cities])
        for cities in ("Ash", "Ash", "Refused")
    ] == [0, 0, 1]
    assert (
        cli.main(["compact", *warehouse_args])
        == cli.main(["publish", *warehouse_args])
        == 0
    )
    assert collect_tuples(
        spark.table(f"{warehouse.namespace}.rainfall_ranking"), "city", "total_hours"
    ) == [("ASH", 3)]
    capsys.readouterr()
    assert cli.main(["report", "hottest_hours", *warehouse_args, "--latest"]) == 0
    assert capsys.readouterr().out.count("ASH") == 2
    assert cli.main(["update", *run_args[1:], "--cities", "Ash,Oak"]) == 0
    assert re.findall("ASH|OAK", capsys.readouterr().out) == ["OAK"]


@pytest.mark.parametrize(
    ("failure", "outcome"),
    [
        (
            HTTPError("url", 503, "busy", None, io.BytesIO(b"later")),
            (503, None, "later"),
        ),
        (URLError(TimeoutError()), (None, "timeout", None)),
        (ConnectionResetError(), (None, "connection", None)),
        (URLError("unknown url type"), (None, "request", None)),
    ],
)
def test_default_transport_maps_exceptions_to_outcomes(monkeypatch, failure, outcome):
    def fail(url, timeout):
        raise failure

    monkeypatch.setattr(http_client, "urlopen", fail)
    assert (
        http_client.attempt_once(URLS["geocode"], http_client.http_get)[1:] == outcome
    )


@pytest.mark.parametrize(
    ("sent", "outcome"),
    [("é".encode(), (200, None, "é")), (b"\xff", (None, "decoding", None))],
)
def test_default_transport_decodes_utf8(monkeypatch, sent, outcome):
    response = io.BytesIO(sent)
    response.status = 200
    monkeypatch.setattr(http_client, "urlopen", lambda url, timeout: response)
    assert (
        http_client.attempt_once(URLS["geocode"], http_client.http_get)[1:] == outcome
    )
