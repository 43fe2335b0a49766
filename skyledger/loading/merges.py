"""Merge strategies that replace stored rows with newer ones. Only changed date partitions are rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.sql import exprs, is_in
from skyledger.operators.sizing import (
    DATED_HOUR_KEY,
    apply_and_partition_by_date,
    target_parallelism,
    task_count,
)
from skyledger.operators.skew import salted_join
from skyledger.operators.versions import tie_breakers
from skyledger.schemas import DAY_KEY, HOUR_KEY, OBSERVATION_COLUMNS
from skyledger.scratch import cached, materialize
from skyledger.sources.tables import Table


def _resolve_merge_actions(versions: DataFrame) -> DataFrame:
    """Return the latest row per city-hour, preferring ``stored`` on ties. Only incoming rows get a ``merge_action``."""
    order_by = ", ".join(
        f"{name} DESC"
        for name in ("ingested_at", "stored", *tie_breakers(OBSERVATION_COLUMNS))
    )
    window_spec = f"PARTITION BY {', '.join(DATED_HOUR_KEY)} ORDER BY {order_by}"
    return (
        versions.selectExpr(
            "*",
            f"row_number() OVER ({window_spec}) AS place",
            f"max(stored) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS known",
        )
        .filter("place = 1")
        .selectExpr(
            *OBSERVATION_COLUMNS,
            "IF(stored, NULL, IF(known, 'updated', 'inserted')) AS merge_action",
        )
    )


def upsert_newer(table: Table, batch: DataFrame) -> DataFrame:
    """Upsert enriched rows into a table with one row per city-hour.

    The batch's latest version of a key is inserted if the key is new, and replaces the stored row if
    it was ingested strictly later. Returns the changed keys with their ``merge_action``.
    """
    source_df = materialize(batch.select(*OBSERVATION_COLUMNS)).selectExpr(
        "*", "false AS stored"
    )
    target_df = table.read_partitions(table.partitions_of(source_df)).selectExpr(
        "*", "true AS stored"
    )
    merged_df = materialize(
        apply_and_partition_by_date(
            target_df.unionByName(source_df), _resolve_merge_actions
        )
    )
    changes = merged_df.filter("merge_action IS NOT NULL")
    if dates := table.partitions_of(changes):
        with target_parallelism(table.spark, task_count(merged_df)):
            table.replace(
                merged_df.filter(is_in("date", dates)).drop("merge_action"),
                gathered=True,
            )
    return changes.select(*HOUR_KEY, "merge_action")


def _get_latest_load_times(observations: DataFrame, alias: str) -> DataFrame:
    return observations.groupBy(*DAY_KEY).agg(*exprs(f"max(ingested_at) AS {alias}"))


def replace_reloaded_days(table: Table, batch: DataFrame) -> DataFrame:
    """Overwrite each city-day in full with its latest load in the batch, if strictly newer than the stored one.

    Returns the city-days that were written.
    """
    with cached(batch):
        stored_load_times = _get_latest_load_times(
            table.read_partitions(table.partitions_of(batch)), "stored_at"
        )
        newer_loads = materialize(
            _get_latest_load_times(batch, "ingested_at")
            .join(stored_load_times, DAY_KEY, "left")
            .filter("stored_at IS NULL OR ingested_at > stored_at")
            .drop("stored_at")
        )
        day_keys = newer_loads.select(*DAY_KEY)
        if dates := table.partitions_of(day_keys):
            unchanged_df = salted_join(
                table.read_partitions(dates),
                day_keys,
                DAY_KEY,
                "timestamp, ingested_at",
                "left_anti",
            )
            replacement_df = salted_join(
                batch, newer_loads, [*DAY_KEY, "ingested_at"], "timestamp", "left_semi"
            )
            table.replace(unchanged_df.unionByName(replacement_df))
    return day_keys
