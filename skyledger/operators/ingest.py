"""Join requests, places and weather payloads, and report failed requests and dropped rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from skyledger.functions.clock import epoch_minutes
from skyledger.functions.parsing import finite_decimal, local_time
from skyledger.functions.sql import exprs
from skyledger.operators.responses import flatten_hours, judge_payloads
from skyledger.operators.rows import with_parsed
from skyledger.operators.skew import salted_join, with_preceding_aggregate
from skyledger.schemas import RAW_RECORD_SCHEMA, REQUEST_KEY
from skyledger.scratch import materialize

# Measures that may be null after cleaning, keyed by null-count column. Precipitation is always filled.
NULL_COUNTS = {
    "null_temperature": "temperature_2m",
    "null_humidity": "relative_humidity_2m",
    "null_windspeed": "windspeed_10m",
    "null_weathercode": "weathercode",
    "null_apparent_temperature": "apparent_temperature",
}


def join_responses(
    requests: DataFrame, places: DataFrame, weather_payloads: DataFrame
) -> DataFrame:
    """Left-join each request to its place and weather ``body``, each null where that step failed.

    The joins run before the bodies are flattened and use list position rather than name as the key,
    so popular cities do not become hot keys and duplicate names do not fan out. Payload selection has
    already partitioned and sorted the bodies by request, so a sort-merge join avoids reshuffling them.
    """
    responses = places.join(weather_payloads.hint("merge"), REQUEST_KEY, "left")
    return requests.join(responses.hint("merge"), REQUEST_KEY, "left")


def raw_records(responses: DataFrame, *request_columns: str) -> DataFrame:
    """Return one raw record per fetched hour, followed by ``request_columns``. Failed requests yield no rows."""
    records = flatten_hours(responses.filter("body IS NOT NULL"))
    return records.select(
        *REQUEST_KEY, "hour_index", *RAW_RECORD_SCHEMA.names, *request_columns
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches of raw records by column name, without deduplicating."""
    return reduce(
        DataFrame.union, (batch.select(*RAW_RECORD_SCHEMA.names) for batch in batches)
    )


def stage_counts(validated_responses: DataFrame, *run_columns: str) -> DataFrame:
    """Aggregate per-request hour counts into each run's outcome and its city and row counts per stage.

    A run that fetched nothing is ``aborted``; one that fetched only invalid timestamps is ``empty``.
    ``run_columns`` follow the counts.
    """
    outcome = """
        CASE WHEN fetched_rows = 0 THEN 'aborted'
             WHEN dry_run THEN 'previewed'
             WHEN transformed_rows = 0 THEN 'empty'
             ELSE 'loaded' END"""
    counts = exprs(
        "count(*) AS cities_requested",
        "count_if(hours > 0) AS cities_fetched",
        "sum(hours) AS fetched_rows",
        "sum(valid_hours) AS transformed_rows",
    )
    return (
        validated_responses.groupBy("run_id", "started_at", "dry_run")
        .agg(*counts)
        .selectExpr(
            "* EXCEPT (dry_run)",
            "IF(dry_run, 0, transformed_rows) AS loaded_rows",
            f"{outcome} AS outcome",
            "IF(fetched_rows = 0, 1, 0) AS exit_code",
            *run_columns,
        )
    )


def city_report(parsed_responses: DataFrame, geocode_outcomes: DataFrame) -> DataFrame:
    """Report each request's outcome, rows fetched, rows dropped for invalid timestamps, and nulls in the rest."""
    outcome = """
        CASE WHEN geocoded IS NULL THEN 'geocode_failed'
             WHEN city IS NULL THEN 'not_resolved'
             ELSE verdict END AS outcome"""
    null_counts = (
        f"bigint(size(filter(timed, (kept, i) -> kept AND {finite_decimal(f'get(hourly.{measure}, i)')} IS NULL)))"
        f" AS {name}"
        for name, measure in NULL_COUNTS.items()
    )
    valid_time_mask = f"coalesce(transform(hourly.time, text -> {local_time('text')} IS NOT NULL), array())"
    row_counts = (
        "bigint(size(timed)) AS fetched_rows",
        "bigint(size(array_remove(timed, true))) AS dropped_rows",
    )
    geocoded = geocode_outcomes.filter("outcome = 'ok'").selectExpr(
        *REQUEST_KEY, "true AS geocoded"
    )
    return (
        with_parsed(parsed_responses, timed=valid_time_mask)
        .selectExpr(
            *REQUEST_KEY, "city_query", "city", "verdict", *row_counts, *null_counts
        )
        .join(geocoded, REQUEST_KEY, "left")
        .selectExpr(
            *REQUEST_KEY,
            "city_query",
            "city",
            outcome,
            "fetched_rows",
            "dropped_rows",
            *NULL_COUNTS,
        )
    )


def with_table_rows(run_counts: DataFrame) -> DataFrame:
    """Add the cumulative row count after each run, assuming the table starts empty and runs load in start order."""
    # Slice by range partition rather than by minute, because a schedule starts many runs at the same time.
    partitioned = run_counts.repartitionByRange("started_at", "run_id")
    preceding_totals = with_preceding_aggregate(
        partitioned,
        "earlier",
        "sum",
        "loaded_rows",
        key=[],
        order="started_at, run_id",
        slice_by="spark_partition_id()",
    )
    return preceding_totals.selectExpr(
        *run_counts.columns, "earlier + loaded_rows AS table_rows"
    )


def skipped_cities(responses: DataFrame) -> DataFrame:
    """Return requests with no rows, their failed stage, and the start of the next non-dry run to fetch that name.

    Recovery times come from a running minimum per name in descending start order, which avoids
    joining every failure to every later success.
    """
    failed_stage = "CASE WHEN city IS NULL THEN 'geocode' WHEN hours = 0 THEN 'weather' END AS failed_stage"
    validated = judge_payloads(responses)
    results = materialize(
        validated.selectExpr(
            *REQUEST_KEY, "city_query", "started_at", "dry_run", failed_stage
        )
    )
    load_times = results.groupBy("city_query", "started_at").agg(
        *exprs(
            "max(IF(failed_stage IS NULL AND NOT dry_run, started_at, NULL)) AS loaded_at"
        )
    )
    recoveries = with_preceding_aggregate(
        load_times,
        "recovered_at",
        "min",
        "loaded_at",
        key=["city_query"],
        order="started_at DESC",
        slice_by=epoch_minutes("started_at"),
    )
    skipped = results.filter("failed_stage IS NOT NULL")
    return salted_join(
        skipped, recoveries, ["city_query", "started_at"], "run_id, list_position"
    ).select(*REQUEST_KEY, "city_query", "failed_stage", "recovered_at")
