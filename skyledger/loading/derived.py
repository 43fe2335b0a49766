"""Tables and views derived from the stored observations for downstream consumers."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from skyledger.functions.sql import exprs, is_in
from skyledger.operators.audits import location_history
from skyledger.operators.reports import standard_reports
from skyledger.operators.screening import screen_readings
from skyledger.operators.sizing import target_parallelism, task_count
from skyledger.operators.sketches import daily_city_sketches
from skyledger.operators.skew import salted_join
from skyledger.operators.summaries import daily_metrics
from skyledger.operators.versions import (
    newest_versions,
    latest_versions_by_place,
    newest_versions_with_copies,
)
from skyledger.schemas import DAY_KEY
from skyledger.scratch import materialize
from skyledger.sources.tables import Table, Warehouse
from skyledger.spatial.clusters import places
from skyledger.spatial.outliers import neighbour_temperature_check

LATEST_VIEW = "latest_observations"
DAILY_ROLLUP = "daily_rollup"
DAILY_ROLLUP_LOADS = "daily_rollup_loads"
SCREENED = "screened_observations"
PLACE_ENTRIES = "place_entries"
PLACE_OBSERVATIONS = "place_observations"
CITY_LOCATIONS = "city_locations"
DAILY_CITY_SKETCHES = "daily_city_sketches"


def register_latest_view(
    observations: DataFrame, view_name: str = LATEST_VIEW
) -> DataFrame:
    """Register the latest version of each city-hour as a temporary view for reports to query."""
    newest_versions_with_copies(observations).createOrReplaceTempView(view_name)
    return observations.sparkSession.table(view_name)


def publish_reports(
    warehouse: Warehouse, snapshot: DataFrame, as_of: date | None = None
) -> dict[str, Table]:
    """Write each standard report to a table of the same name, overwriting its previous contents.

    Pass a ``Table.snapshot()`` or a DataFrame read from plain files. Both pin their file listing, so the
    reports stay consistent with each other even during a concurrent load.
    """
    reports = {
        name: build_report(snapshot)
        for name, build_report in standard_reports(as_of).items()
    }
    tables = {
        name: warehouse.table(name, report_df.schema)
        for name, report_df in reports.items()
    }
    # Write concurrently so that one report's scan uses the cores left idle by another's final sort.
    with ThreadPoolExecutor(len(reports)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(warehouse.spark)(tables[name].replace),
                report_df,
            )
            for name, report_df in reports.items()
        ]
    for future in futures:
        future.result()
    return tables


def _build_rollup_rows(observations: DataFrame, refreshed: bool) -> DataFrame:
    latest_df = newest_versions(
        observations, "date", "temperature_c", "precipitation", "is_rainy_hour"
    )
    return daily_metrics(latest_df).selectExpr("*", f"{refreshed} AS refreshed")


def refresh_daily_rollup(warehouse: Warehouse, snapshot: DataFrame) -> Table:
    """Build the daily city metrics table, or incrementally recompute the city-days affected by new loads.

    ``daily_rollup_loads`` tracks the row count per date of every applied ``ingested_at``, including the latest.
    Change detection reads only those two columns, and catches both late-arriving loads and the remainder of
    loads that were partially written at the last refresh. Recomputed rows are flagged ``refreshed``.
    """
    full_rollup_df = _build_rollup_rows(snapshot, refreshed=False)
    rollup_table = warehouse.table(DAILY_ROLLUP, full_rollup_df.schema, "date")
    load_counts = materialize(
        snapshot.groupBy("date", "ingested_at").agg(*exprs("count(*) AS row_count"))
    )
    applied_loads = warehouse.table(DAILY_ROLLUP_LOADS, load_counts.schema)
    if applied_loads.read().isEmpty():
        rollup_table.replace(full_rollup_df)
        applied_loads.replace(load_counts)
        return rollup_table

    new_loads = materialize(
        load_counts.join(applied_loads.read(), load_counts.columns, "left_anti")
    )
    if dates := rollup_table.partitions_of(new_loads):
        pruned_df = snapshot.filter(is_in("date", dates))
        new_observations = salted_join(
            pruned_df, new_loads, ["date", "ingested_at"], "city", "left_semi"
        )
        affected_days = materialize(new_observations.select(*DAY_KEY).distinct())
        versions = salted_join(
            pruned_df, affected_days, DAY_KEY, "ingested_at", "left_semi"
        )
        unchanged_df = rollup_table.read_partitions(dates).join(
            affected_days, DAY_KEY, "left_anti"
        )
        rollup_table.replace(
            unchanged_df.unionByName(_build_rollup_rows(versions, refreshed=True))
        )
        applied_loads.replace(load_counts)
    return rollup_table


def publish_screened(warehouse: Warehouse, snapshot: DataFrame) -> Table:
    """Overwrite the screened table with one row per city-hour, with invalid readings nulled and flagged.

    It keeps the observation columns, so every report can read it. Rows are sorted by date to enable file skipping.
    """
    with target_parallelism(warehouse.spark, task_count(snapshot)):
        screened_df = screen_readings(
            materialize(newest_versions(snapshot)),
            materialize(neighbour_temperature_check(snapshot)),
        )
        return warehouse.publish(SCREENED, screened_df.sortWithinPartitions("date"))


def rekey_by_place(warehouse: Warehouse, snapshot: DataFrame) -> Table:
    """Publish the mapping of names and sites to places, then publish and return the hourly series per place."""
    place_entries = warehouse.publish(PLACE_ENTRIES, places(snapshot)).snapshot()
    with target_parallelism(warehouse.spark, task_count(snapshot)):
        return warehouse.publish(
            PLACE_OBSERVATIONS, latest_versions_by_place(snapshot, place_entries)
        )


def store_city_locations(warehouse: Warehouse, observations: DataFrame) -> Table:
    """Overwrite the dimension table that holds each city's location history."""
    return warehouse.publish(CITY_LOCATIONS, location_history(observations))


def store_city_sketches(warehouse: Warehouse, observations: DataFrame) -> Table:
    """Upsert the city sketches for the dates in ``observations``, leaving other dates unchanged."""
    sketches = daily_city_sketches(observations)
    table = warehouse.table(DAILY_CITY_SKETCHES, sketches.schema)
    table.upsert(sketches, ["date"])
    return table
