"""Load and maintenance operations on the observations table, each run against a trial copy."""

from __future__ import annotations

from contextlib import suppress
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.sql import exprs, literal, is_in
from skyledger.loading import appends, derived, maintenance, merges
from skyledger.operators.sizing import repartition_by_key, task_count
from skyledger.operators.versions import latest_versions_by_date
from skyledger.plans.cleaning import transform_observations
from skyledger.plans.reports import REPORT_DATE
from skyledger.schemas import DAY_KEY, HOUR_KEY, OBSERVATION_COLUMNS
from skyledger.sources.datasets import read_dataset, read_observations, read_raw_records
from skyledger.sources.tables import Table, Warehouse

FIRST_ROLLUP_AT = datetime(2024, 1, 29)


class _SimulatedCrash(Exception):
    """Raised to simulate a job's process crashing mid-run."""


def _create_observations_table(warehouse: Warehouse, observations: DataFrame) -> Table:
    table = warehouse.observations()
    table.append(observations)
    return table


def append_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the cleaned raw records, then an empty batch, and return the resulting table."""
    table = _create_observations_table(
        Warehouse.trial(spark), read_observations(spark, data_dir)
    )
    batch = transform_observations(spark, data_dir)
    appends.append_observations(table, batch)
    appends.append_observations(table, batch.filter("false"))
    return table.read()


def resume_stopped_load(
    spark: SparkSession, data_dir: str, crash_at_load: int = 3
) -> DataFrame:
    """Simulate crash recovery: load the raw records by fetch date, crash during a load, then restart twice.

    Returns table statistics for each fetch and city, which match those of an uninterrupted job.
    """
    warehouse = Warehouse.trial(spark)
    records = read_raw_records(spark, data_dir)

    def inject_crash(load_number: int, total_loads: int) -> None:
        if load_number == min(crash_at_load, total_loads):
            raise _SimulatedCrash

    with suppress(_SimulatedCrash):
        appends.load_backlog(warehouse, records, on_written=inject_crash)
    appends.load_backlog(warehouse, records)
    appends.load_backlog(warehouse, records)
    aggregates = exprs(
        "count(*) AS row_count",
        "count(DISTINCT timestamp) AS distinct_hours",
        "min(timestamp) AS first_timestamp",
        "max(timestamp) AS last_timestamp",
    )
    return (
        warehouse.observations().read().groupBy("ingested_at", "city").agg(*aggregates)
    )


def load_preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviewed CSV previews, and return the typed rows that were accepted. Malformed lines are quarantined."""
    return appends.load_preview_lines(
        Warehouse.trial(spark), read_dataset(spark, data_dir, "preview_lines")
    )


def quarantine_impossible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid raw records, and return the quarantined ones with the validation rules they failed."""
    quarantine = appends.validate_and_load_records(
        Warehouse.trial(spark), read_raw_records(spark, data_dir)
    )
    return quarantine.read().select("batch_id", "city", "timestamp", "reasons")


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the hours after each city's watermark, and report per city what was added, skipped and lost."""
    warehouse = Warehouse.trial(spark)
    _create_observations_table(warehouse, read_observations(spark, data_dir))
    return appends.append_incremental(
        warehouse, transform_observations(spark, data_dir)
    )


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the cleaned raw records into a deduplicated table, and return every row with its merge action."""
    table = Warehouse.trial(spark).observations()
    table.append(
        latest_versions_by_date(read_observations(spark, data_dir)), gathered=True
    )
    changed_keys = merges.upsert_newer(table, transform_observations(spark, data_dir))
    dates = table.partitions_of(
        changed_keys.selectExpr("CAST(timestamp AS date) AS date")
    )
    rewritten = table.read_partitions(dates)
    unchanged = table.read().filter(f"NOT ({is_in('date', dates)})")
    num_tasks = task_count(rewritten)
    # The changed keys are tiny on disk but can be as numerous as the batch's rows, so they must not be broadcast.
    actions = repartition_by_key(changed_keys, HOUR_KEY, num_tasks).hint("merge")
    with_actions = repartition_by_key(rewritten, HOUR_KEY, num_tasks).join(
        actions, HOUR_KEY, "left"
    )
    merged = with_actions.unionByName(unchanged, allowMissingColumns=True)
    return merged.selectExpr(
        *OBSERVATION_COLUMNS, "coalesce(merge_action, 'kept') AS merge_action"
    )


def replace_reloaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite whole city-days with their latest fetch, and count each city-day's rows before and after."""
    observations = read_observations(spark, data_dir)
    table = _create_observations_table(Warehouse.trial(spark), observations)
    reloaded = merges.replace_reloaded_days(
        table, transform_observations(spark, data_dir)
    )
    return (
        table.read()
        .groupBy(*DAY_KEY)
        .agg(*exprs("count(*) AS rows_after", "max(ingested_at) AS last_ingested_at"))
        .join(observations.groupBy(*DAY_KEY).count(), DAY_KEY, "left")
        .join(reloaded.selectExpr("*", "true AS written"), DAY_KEY, "left")
        .selectExpr(
            *DAY_KEY,
            "written IS NOT NULL AS reloaded",
            "coalesce(count, 0) AS rows_before",
            "rows_after",
            "last_ingested_at",
        )
    )


def compact_observations(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Remove superseded rows from the settled dates, and return per-date statistics before and after compaction."""
    observations = read_observations(spark, data_dir)
    table = _create_observations_table(Warehouse.trial(spark), observations)
    maintenance.compact_settled_dates(table, as_of)
    settled_sql = f"{maintenance.is_settled(as_of)} AS settled"
    stats_before = observations.groupBy("date").agg(
        *exprs(settled_sql, "count(*) AS rows_before")
    )
    aggregates_after = exprs(
        "count(*) AS rows_after",
        "min(ingested_at) AS oldest_ingested_at",
        "sum(precipitation) AS total_precipitation_mm",
    )
    return stats_before.join(
        table.read().groupBy("date").agg(*aggregates_after), "date"
    )


def relabel_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the rows whose missing reading was labelled cold or storm, and return the changes."""
    return maintenance.relabel_missing_readings(
        _create_observations_table(
            Warehouse.trial(spark), read_observations(spark, data_dir)
        )
    )


def refresh_daily_rollup(
    spark: SparkSession, data_dir: str, first_built_at: datetime = FIRST_ROLLUP_AT
) -> DataFrame:
    """Build the daily rollup from the loads before ``first_built_at``, then refresh it with the remaining loads."""
    warehouse = Warehouse.trial(spark)
    observations = read_observations(spark, data_dir)
    derived.refresh_daily_rollup(
        warehouse, observations.filter(f"ingested_at < {literal(first_built_at)}")
    )
    return derived.refresh_daily_rollup(warehouse, observations).read()
