"""Standard reports over the observations table, computed without deduplication."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skyledger.loading import derived
from skyledger.operators import reports
from skyledger.sources.datasets import read_observations
from skyledger.sources.tables import Warehouse

# Plans use this fixed date as the current date so that their results are reproducible. Pass
# ``as_of=None`` to use today's date in UTC, which is the default of the underlying operators.
REPORT_DATE = date(2024, 1, 30)

# The column holding the source row count, for each report that has one.
_ROW_COUNT_COLUMNS = {
    "heat_distribution": "hour_count",
    "rainfall_ranking": "total_hours",
    "condition_frequency": "hours",
    "duplicate_keys": "row_count",
}


def scan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reports' source table: all 19 columns in schema order, including duplicate rows."""
    return read_observations(spark, data_dir)


def recent_days(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return the observations from a week before ``as_of`` onward."""
    return reports.recent_days(read_observations(spark, data_dir), as_of)


def daily_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Summarize temperature, humidity, rain and wind per city and day, from a week before ``as_of`` onward."""
    return reports.daily_summary(read_observations(spark, data_dir), as_of)


def hottest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 observations with the highest apparent temperature across all cities and dates."""
    return reports.hottest_hours(read_observations(spark, data_dir))


def heat_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each city's hours by heat index category."""
    return reports.heat_distribution(read_observations(spark, data_dir))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean temperature, humidity and wind by hour of the day."""
    return reports.hourly_profile(read_observations(spark, data_dir))


def rainfall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by total rainfall, with their share of rainy hours."""
    return reports.rainfall_ranking(read_observations(spark, data_dir))


def condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each weather condition in each city."""
    return reports.condition_frequency(read_observations(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the city-hour keys duplicated by overlapping runs."""
    return reports.duplicate_keys(read_observations(spark, data_dir))


def share_of_city(
    spark: SparkSession, data_dir: str, category_column: str = "wind_category"
) -> DataFrame:
    """Return the distribution of each city's hours by ``category_column``, which defaults to the wind category."""
    return reports.share_of_city(read_observations(spark, data_dir), category_column)


def publish_reports(
    spark: SparkSession, data_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Write all seven reports from one table snapshot, and return each report's output and source row counts."""
    report_tables = derived.publish_reports(
        Warehouse.trial(spark), read_observations(spark, data_dir), as_of
    )

    def summarize_report(name: str) -> DataFrame:
        coverage_sql = (
            f"coalesce(sum({_ROW_COUNT_COLUMNS[name]}), 0)"
            if name in _ROW_COUNT_COLUMNS
            else "bigint(NULL)"
        )
        report = report_tables[name].read()
        return report.selectExpr(
            f"'{name}' AS report",
            "count(*) AS row_count",
            f"{coverage_sql} AS rows_covered",
        )

    return reduce(DataFrame.union, map(summarize_report, report_tables))
