"""Append-only load strategies for the observations table."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from skyledger.functions.clock import utc_now
from skyledger.functions.sql import exprs, literal
from skyledger.operators.cleaning import conform_to_schema, to_observations
from skyledger.operators.planning import city_watermarks
from skyledger.operators.quality import with_rule_violations
from skyledger.operators.skew import salted_join, skew_safe_except_all
from skyledger.schemas import (
    HOUR_KEY,
    OBSERVATION_COLUMNS,
    RAW_RECORD_SCHEMA,
    schema_of,
)
from skyledger.scratch import materialize
from skyledger.sources.tables import Table, Warehouse
from skyledger.sources.text_lines import parse_preview_lines

log = logging.getLogger(__name__)

FINISHED_FETCHES = "finished_fetches"
WATERMARKS = "city_watermarks"


def append_observations(table: Table, batch: DataFrame) -> int:
    """Conform enriched rows to the table schema, append them if there are any, and return the table's row count."""
    if batch.isEmpty():
        log.info("nothing to append to %s", table.name)
    else:
        table.append(conform_to_schema(batch))
    row_count = table.read().count()
    log.info("%s now holds %d rows", table.name, row_count)
    return row_count


def validate_and_load_records(warehouse: Warehouse, records: DataFrame) -> Table:
    """Append valid raw records, quarantine invalid records in full, and return the quarantine table."""
    validated = with_rule_violations(records)
    quarantine = warehouse.quarantine("records", validated.filter("reasons != ''"))
    warehouse.observations().append(
        to_observations(validated.filter("reasons = ''"), "fetched_at")
    )
    return quarantine


def load_preview_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Append valid lines from reviewed CSV previews, quarantine the rest, and return the appended rows."""
    accepted, rejected = parse_preview_lines(lines)
    warehouse.quarantine("preview_lines", rejected)
    warehouse.observations().append(accepted)
    return accepted


def _collect_distinct_dates(df: DataFrame, column: str) -> set[date]:
    return {
        day for (day,) in df.selectExpr(f"CAST({column} AS date)").distinct().collect()
    }


def _midnight_literal(day: date) -> str:
    return literal(datetime.combine(day, time()))


def _is_on_date(day: date, column: str) -> str:
    return f"{column} >= {_midnight_literal(day)} AND {column} < {_midnight_literal(day + timedelta(1))}"


def load_backlog(
    warehouse: Warehouse,
    records: DataFrame,
    on_written: Callable[[int, int], None] | None = None,
) -> list[date]:
    """Load raw records in one batch per ``fetched_at`` date, oldest first, and return the dates loaded.

    After its rows are written, each fetch is checkpointed with its row count and checksum so that reruns skip it.
    Late-arriving fetches are loaded regardless of date. If a fetch has grown, or its load was interrupted before
    the checkpoint, only the missing rows are appended. ``on_written(batch_number, total_batches)`` is called after
    each batch is written and before it is checkpointed.
    """
    table = warehouse.observations()
    aggregations = exprs(
        "count(*) AS records",
        f"sum(hash({', '.join(RAW_RECORD_SCHEMA.names)})) AS checksum",
    )
    incoming = records.groupBy("fetched_at").agg(*aggregations)
    finished = warehouse.table(
        FINISHED_FETCHES,
        StructType([*incoming.schema, *schema_of(finished_at="timestamp_ntz")]),
    )
    fetches = materialize(incoming.join(finished.read(), incoming.columns, "left_anti"))
    pending_dates = sorted(_collect_distinct_dates(fetches, "fetched_at"))
    if not pending_dates:
        return []
    existing_dates = _collect_distinct_dates(
        table.read().filter(f"ingested_at >= {_midnight_literal(pending_dates[0])}"),
        "ingested_at",
    )
    observations = to_observations(records, "fetched_at")
    fetch_times = fetches.selectExpr("fetched_at AS ingested_at")

    for batch_number, day in enumerate(pending_dates, 1):
        batch = observations.filter(_is_on_date(day, "ingested_at"))
        if day in existing_dates:
            batch, existing = (
                salted_join(
                    df, fetch_times, ["ingested_at"], "city, timestamp", "left_semi"
                )
                for df in (batch, table.read().filter(_is_on_date(day, "ingested_at")))
            )
            batch = skew_safe_except_all(batch, existing)
        table.append(batch)
        if on_written:
            on_written(batch_number, len(pending_dates))
        loaded_fetches = fetches.filter(_is_on_date(day, "fetched_at"))
        finished.append(
            loaded_fetches.selectExpr("*", f"{literal(utc_now())} AS finished_at")
        )
    return pending_dates


def open_watermarks(warehouse: Warehouse) -> Table:
    """Open the watermark table, which tracks the latest loaded hour per city."""
    return warehouse.table(
        WATERMARKS, schema_of(city="string", watermark="timestamp_ntz")
    )


def _merge_watermarks(watermarks: DataFrame, updates: DataFrame) -> DataFrame:
    return (
        watermarks.union(updates)
        .groupBy("city")
        .agg(*exprs("max(watermark) AS watermark"))
    )


def get_current_watermarks(warehouse: Warehouse, start_date: date | None) -> DataFrame:
    """Return the latest loaded hour per city, guaranteed to be exact if it falls on or after ``start_date``.

    Saved watermarks can be stale after an interrupted run or another type of load, so those dates are rescanned.
    """
    saved = open_watermarks(warehouse).read()
    existing = warehouse.observations().read()
    to_scan = (
        existing
        if saved.isEmpty()
        else existing.filter(f"date >= {literal(start_date)}")
    )
    return materialize(_merge_watermarks(saved, city_watermarks(to_scan)))


def append_and_advance_watermarks(
    warehouse: Warehouse,
    batch: DataFrame,
    watermarks: DataFrame,
    latest: DataFrame | None = None,
) -> None:
    """Append ``batch``, then advance and save ``watermarks`` only after the write succeeds.

    To avoid rescanning ``batch``, pass ``latest``: a subset of its keys that includes each city's latest hour.
    """
    warehouse.observations().append(batch)
    open_watermarks(warehouse).replace(
        _merge_watermarks(
            watermarks, city_watermarks(batch if latest is None else latest)
        )
    )


def _flag_hours_to_append(batch: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Deduplicate to the first ingested row per city-hour, adding a ``copies`` count and an ``appended`` flag.

    Loads do not need to be replayed in order: an hour is appended if and only if it is after the watermark
    and no earlier load contained a later hour for the same city.
    """
    value_cols = [
        name for name in OBSERVATION_COLUMNS if name not in (*HOUR_KEY, "ingested_at")
    ]
    running_min_ingested = "min(ingested_at) OVER (PARTITION BY city ORDER BY timestamp DESC ROWS UNBOUNDED PRECEDING)"
    return (
        batch.groupBy(*HOUR_KEY)
        .agg(
            *exprs(
                f"min(struct(ingested_at, {', '.join(value_cols)})) AS first",
                "count(*) AS copies",
            )
        )
        .select(*HOUR_KEY, "first.*", "copies")
        .join(watermarks, "city", "left")
        .selectExpr(
            "*",
            f"coalesce(timestamp > watermark, true) AND ingested_at = {running_min_ingested} AS appended",
        )
    )


def _summarize_by_city(
    flagged: DataFrame,
    existing: DataFrame,
    old_watermarks: DataFrame,
    new_watermarks: DataFrame,
) -> DataFrame:
    counts = flagged.groupBy("city").agg(
        *exprs("count_if(appended) AS appended", "sum(copies) AS offered")
    )
    missing = flagged.filter("NOT appended").join(
        existing.select(*HOUR_KEY).distinct(), HOUR_KEY, "left_anti"
    )
    return (
        new_watermarks.toDF("city", "new_watermark")
        .join(old_watermarks.toDF("city", "old_watermark"), "city", "left")
        .join(counts, "city", "left")
        .join(missing.groupBy("city").agg(*exprs("count(*) AS lost")), "city", "left")
        .selectExpr(
            "city",
            "old_watermark",
            "new_watermark",
            "coalesce(appended, 0) AS appended_rows",
            "coalesce(offered - appended, 0) AS skipped_rows",
            "coalesce(lost, 0) AS lost_hours",
        )
    )


def append_incremental(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Append only the hours after each city's watermark, evaluated in load order, then advance the watermarks.

    Returns each city's old and new watermark, appended and skipped row counts, and ``lost_hours``: the number
    of skipped hours that are missing from the table and that an incremental load will never backfill.
    """
    (start_date,) = batch.selectExpr("min(date)").first()
    old_watermarks = get_current_watermarks(warehouse, start_date)
    flagged = materialize(_flag_hours_to_append(batch, old_watermarks))
    append_and_advance_watermarks(warehouse, flagged.filter("appended"), old_watermarks)
    existing = warehouse.observations().snapshot(since=start_date or date.max)
    return _summarize_by_city(
        flagged, existing, old_watermarks, open_watermarks(warehouse).snapshot()
    )
