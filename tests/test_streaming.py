"""Tests for streaming jobs with late, duplicate and redelivered input. The response bodies are synthetic."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger import cli
from skyledger.schemas import ATTEMPT_SCHEMA, BATCHED_RECORD_SCHEMA
from skyledger.sources.tables import Table
from skyledger.streaming import keyed, records, responses
from skyledger.streaming.runner import read_landing_stream, start
from tests.support import (
    assert_rows_equal,
    at,
    attempt,
    make_dataframe,
    record,
    list_data_files,
    collect_tuples,
)


@pytest.fixture
def feeder(spark, warehouse, tmp_path):
    """Set up a job and return a function that appends rows to each landing directory, restarts it and reads its table."""

    def set_up(job_factory, *schemas):
        landing_dirs = [tmp_path / f"inbox-{index}" for index in range(len(schemas))]
        for landing_dir in landing_dirs:
            landing_dir.mkdir()

        def ingest(*batches):
            for landing_dir, schema, rows in zip(landing_dirs, schemas, batches):
                make_dataframe(spark, schema, rows).write.parquet(
                    str(landing_dir), mode="append"
                )
            job = job_factory(
                warehouse,
                *(
                    read_landing_stream(spark, str(landing_dir), schema)
                    for landing_dir, schema in zip(landing_dirs, schemas)
                ),
            )
            start(job, str(tmp_path / "checkpoint")).awaitTermination()
            spark.catalog.refreshTable(job.table.name)
            return job.table.read()

        return ingest

    return set_up


def test_replay_of_uncommitted_batch_is_idempotent(feeder, monkeypatch):
    ingest = feeder(records.daily_digest, BATCHED_RECORD_SCHEMA)
    ingest([record(0, temperature_2m="10")])
    original_append = Table.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "append", append_then_fail)
        ingest([record(1, temperature_2m="20")])
    assert collect_tuples(ingest(), "row_count", "avg_temp_c") == [(2, 15.0)]


def test_only_new_versions_are_emitted(feeder):
    ingest = feeder(records.new_or_revised_records, BATCHED_RECORD_SCHEMA)
    assert ingest([record(precipitation="3.0")] * 3 + [record()]).count() == 2
    refetched_rows = [
        record(fetched=99_999, country="Moved", precipitation=text)
        for text in ("3.0", "+3.0", "", None)
    ]
    assert_rows_equal(
        ingest(refetched_rows).select("precipitation"),
        [["3.0"], ["+3.0"], [""], [None]],
    )


def test_older_fetch_does_not_overwrite_newer_fetch(feeder):
    ingest = feeder(records.keyed_observations, BATCHED_RECORD_SCHEMA)
    ingest([record(fetched=5)])
    assert collect_tuples(
        ingest([record(fetched=4, temperature_2m="9")]), "temperature_c", "ingested_at"
    ) == [(None, at(5))]


def test_upsert_breaks_ties_by_value_and_preserves_other_hours(feeder):
    ingest = feeder(records.keyed_observations, BATCHED_RECORD_SCHEMA)
    ingest([record(hour, temperature_2m="5") for hour in range(4)])
    result_df = ingest(
        [record(0, temperature_2m="6"), record(1, temperature_2m="4"), record(2)] * 2
    )
    assert_rows_equal(
        result_df.select("timestamp", "temperature_c"),
        [(at(0), 6.0), (at(1), 5.0), (at(2), 5.0), (at(3), 5.0)],
    )


def test_edge_case_records_produce_one_row_per_city_hour(feeder):
    ingest = feeder(records.keyed_observations, BATCHED_RECORD_SCHEMA)
    assert ingest([record(timestamp="soon"), record(timestamp=None)]).isEmpty()
    ingest(
        [
            record(city=None, fetched=4),
            record(city="", fetched_at=None),
            record(temperature_2m="-0.0"),
        ]
        * 2
    )
    result_df = ingest(
        [
            record(city=None, fetched=5),
            record(city="", fetched=3),
            record(fetched_at=None),
        ]
    )
    assert_rows_equal(
        result_df.select("city", "ingested_at"),
        [(None, at(5)), ("", at(3)), ("Ash", at(1000))],
    )
    assert collect_tuples(
        result_df.filter("city = 'Ash'").selectExpr("string(temperature_c)")
    ) == [("0.0",)]


def test_current_conditions_show_latest_hour_with_temperature(feeder):
    ingest = feeder(records.current_conditions, BATCHED_RECORD_SCHEMA)
    ingest([record(5, temperature_2m="1"), record(6)])
    conditions_df = ingest([record(4, fetched=2000, temperature_2m="2")])
    assert collect_tuples(
        conditions_df, "timestamp", "temperature_c", "records_seen"
    ) == [(at(5), 1.0, 2)]


def test_revised_hour_updates_all_four_sliding_windows(feeder):
    ingest = feeder(records.sliding_rainfall, BATCHED_RECORD_SCHEMA)
    ingest([record(0, precipitation="5"), record(6, precipitation="1")])
    windows_df = ingest(
        [record(0, fetched=1001), record(6, fetched=999, precipitation="7")]
    )
    assert_rows_equal(
        windows_df.select("window_start", "hours", "rainy_hours", "total_rain_mm"),
        [
            (at(-18), 1, 0, 0.0),
            (at(-12), 2, 1, 1.0),
            (at(-6), 2, 1, 1.0),
            (at(0), 2, 1, 1.0),
            (at(6), 1, 1, 1.0),
        ],
    )


def test_late_record_merges_two_alerts(feeder):
    ingest = feeder(records.heat_alerts, BATCHED_RECORD_SCHEMA)
    assert (
        ingest(
            [record(hour, apparent_temperature="41") for hour in (0, 24, 100)]
        ).count()
        == 3
    )
    alerts_df = ingest(
        [
            record(23, fetched=7, apparent_temperature="50"),
            record(0, apparent_temperature="42"),
            record(100),
        ]
    )
    assert_rows_equal(
        alerts_df.drop("city", "timestamps", "bucket"),
        [(at(0), at(24), 3, 50.0, at(7)), (at(100), at(100), 1, 41.0, at(1000))],
    )


def test_responses_match_regardless_of_arrival_order(feeder):
    def make_geocode_attempt(position):
        return attempt(position, body='{"results":[null]}', received_at=at(0))

    def make_weather_attempt(position, minutes):
        return attempt(position, received_at=at(minutes / 60))

    ingest = feeder(responses.matched_responses, ATTEMPT_SCHEMA, ATTEMPT_SCHEMA)
    assert collect_tuples(
        ingest([make_geocode_attempt(0)], [make_weather_attempt(1, 10)]), "answered_at"
    ) == [(None,)]
    pairs_df = ingest(
        [
            make_geocode_attempt(1),
            make_geocode_attempt(2),
            attempt(3, body='{"results":[]}'),
        ],
        [make_weather_attempt(0, 0), make_weather_attempt(2, 10.1)],
    )
    assert_rows_equal(
        pairs_df.select("list_position", "latency_seconds"),
        [(0, 0.0), (1, 600.0), (2, None)],
    )


def test_fetch_health_counts_late_duplicate_once(feeder):
    ingest = feeder(responses.fetch_health, ATTEMPT_SCHEMA, ATTEMPT_SCHEMA)
    ingest([attempt(0, status=503)], [attempt(0, status=302)])
    health_df = ingest([attempt(0, status=503), attempt(1)])
    assert_rows_equal(
        health_df.drop("hour_start", "week"),
        [("geocode", 2, 0, 1, 0, 1, 0, 0.5), ("weather", 1, 0, 0, 0, 0, 1, 1.0)],
    )


def test_duplicate_and_malformed_responses_are_skipped(spark, feeder):
    schema = "run_id bigint, list_position int, city string, country string, latitude double, longitude double"
    places_df = make_dataframe(
        spark, schema, [(1, position, "Ash", None, 1.0, 2.0) for position in (0, 1)]
    )
    body = json.dumps({"hourly": {"time": ["2024-01-01T00:00"]}})
    ingest = feeder(
        partial(responses.landed_observations, places=places_df), ATTEMPT_SCHEMA
    )

    assert (
        ingest(
            [attempt(0, body=body), attempt(1, body=body[:-1]), attempt(2, body=body)]
        ).count()
        == 1
    )
    assert_rows_equal(
        ingest([attempt(0, body=body), attempt(0, 4, body=body)]).select("ingested_at"),
        [[at(1)], [at(4)]],
    )


def test_uncommitted_files_are_not_visible_to_readers(spark, warehouse, feeder):
    ingest = feeder(records.new_or_revised_records, BATCHED_RECORD_SCHEMA)
    ingest([record()])
    (data_file,) = list_data_files(warehouse)
    data_file.with_name("part-orphan.parquet").write_bytes(data_file.read_bytes())
    assert ingest().count() == 1


@pytest.mark.parametrize(
    ("job", "rows_per_hour"),
    [
        (records.new_or_revised_records, 1),
        (records.daily_digest, 1),
        (records.sliding_rainfall, 4),
        (records.heat_alerts, 1),
    ],
)
def test_only_records_older_than_watermark_are_dropped(feeder, job, rows_per_hour):
    def make_daily_records(*days):
        return [record(24 * day, apparent_temperature="45") for day in days]

    ingest = feeder(partial(job, horizon="10 days"), BATCHED_RECORD_SCHEMA)
    ingest(make_daily_records(0, 30))
    assert ingest(make_daily_records(0, 5, 25)).count() == 3 * rows_per_hour


def test_only_attempts_older_than_watermark_are_dropped(feeder):
    ingest = feeder(
        partial(responses.fetch_health, horizon="2 days"),
        ATTEMPT_SCHEMA,
        ATTEMPT_SCHEMA,
    )
    ingest([attempt(0, received_at=at(0)), attempt(1, received_at=at(100))])
    health_df = ingest([attempt(2, received_at=at(0)), attempt(3, received_at=at(60))])
    assert_rows_equal(
        health_df.select("hour_start", "attempts"),
        [(at(0), 1), (at(60), 1), (at(100), 1)],
    )


def count_rows_written(warehouse, action):
    files_before = list_data_files(warehouse)
    action()
    return sum(
        pq.read_metadata(path).num_rows
        for path in list_data_files(warehouse) - files_before
    )


@pytest.mark.parametrize(
    ("job", "changed_rows"),
    [
        (records.keyed_observations, 1),
        (records.current_conditions, 1),
        (records.daily_digest, 1),
        (records.sliding_rainfall, 4),
        (records.heat_alerts, 1),
    ],
)
def test_single_record_writes_only_changed_rows(warehouse, feeder, job, changed_rows):
    high_temps = {"temperature_2m": "40", "apparent_temperature": "45"}
    ingest = feeder(job, BATCHED_RECORD_SCHEMA)
    ingest(
        [
            record(hour, f"City {city}", **high_temps)
            for city in range(60)
            for hour in range(0, 150, 30)
        ]
    )
    assert (
        count_rows_written(
            warehouse, lambda: ingest([record(61, "City 7", **high_temps)])
        )
        == changed_rows
    )


def test_single_response_writes_one_matched_pair(warehouse, feeder):
    ingest = feeder(responses.matched_responses, ATTEMPT_SCHEMA, ATTEMPT_SCHEMA)
    ingest([attempt(position, body='{"results":[{}]}') for position in range(200)])
    assert count_rows_written(warehouse, lambda: ingest([], [attempt(7)])) == 1


def test_no_op_upsert_writes_no_rows(warehouse, feeder):
    ingest = feeder(records.keyed_observations, BATCHED_RECORD_SCHEMA)
    ingest([record(fetched=5)])
    assert (
        count_rows_written(
            warehouse, lambda: ingest([record(fetched=5), record(fetched=4)])
        )
        == 0
    )


def test_alert_merge_recovers_from_partial_write(feeder, monkeypatch):
    ingest = feeder(records.heat_alerts, BATCHED_RECORD_SCHEMA)
    ingest([record(hour, apparent_temperature="41") for hour in (0, 40)])
    original_append = Table.append

    def append_tombstones_then_fail(table, df):
        original_append(table, df.filter("removed"))
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "append", append_tombstones_then_fail)
        ingest([record(20, apparent_temperature="41")])
    assert collect_tuples(ingest(), "start_time", "end_time", "dangerous_hours") == [
        (at(0), at(40), 3)
    ]


def test_compaction_drops_only_superseded_rows_in_mostly_stale_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "_BATCHES_PER_COMPACTION", 4)
    schema = "name string, value int, part int"
    table = keyed.KeyedTable.open(
        warehouse, "values", make_dataframe(spark, schema, []).schema, ["name"], "part"
    )
    batches = [
        [("busy", 0, 1, False), ("gone", 0, 1, False), ("quiet", 0, 2, False)],
        [("busy", 1, 1, False), ("gone", 0, 1, True)],
        *([("busy", value, 1, False)] for value in (2, 3, 4)),
    ]
    for batch_id, rows in enumerate(batches):
        table.write(batch_id, make_dataframe(spark, f"{schema}, removed boolean", rows))

    assert_rows_equal(table.read(), [("busy", 4, 1), ("quiet", 0, 2)])
    assert_rows_equal(
        table.log.read().select("name", "stream_batch"),
        [("busy", 3), ("busy", 4), ("quiet", 0)],
    )
    assert warehouse.superseded_folders() == [f"{table.log.base_folder}/part=1"]


def test_cli_stream_command(spark, warehouse, tmp_path):
    def run_stream(name, checkpoint):
        path_args = [
            "--inbox",
            str(tmp_path / "inbox"),
            "--checkpoint",
            str(tmp_path / checkpoint),
        ]
        warehouse_args = [
            "--warehouse",
            warehouse.location,
            "--namespace",
            warehouse.namespace,
        ]
        return cli.main(
            ["stream", name, *path_args, *warehouse_args, "--horizon", "10 days"]
        )

    for rows in ([record(24 * 30), record(24 * 30)], [record(0)]):
        make_dataframe(spark, BATCHED_RECORD_SCHEMA, rows).write.parquet(
            str(tmp_path / "inbox"), mode="append"
        )
        assert run_stream("daily_digest", "checkpoint") == 0
    assert collect_tuples(
        spark.table(f"{warehouse.namespace}.daily_digest"), "row_count"
    ) == [(2,)]
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        run_stream("daily_digest", "other")
    with pytest.raises(SystemExit):
        run_stream("current_conditions", "third")
