"""Log and persist the per-city results of each run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.ingest import NULL_COUNTS
from skyledger.schemas import REQUEST_KEY
from skyledger.scratch import staged
from skyledger.sources.datasets import dataset_path

log = logging.getLogger(__name__)

CITY_REPORTS = "city_reports"

_MAX_NAMES_PER_WARNING = 100


def deliver(city_report: DataFrame, folder: str | None = None) -> None:
    """Log warnings for skipped cities, dropped rows and remaining nulls. Append the report to ``folder`` if given."""
    with staged(city_report) as report_df:
        if folder:
            report_df.hint("rebalance").write.parquet(
                dataset_path(folder, CITY_REPORTS), mode="append"
            )
        sum_exprs = (f"sum({name})" for name in ("dropped_rows", *NULL_COUNTS))
        skipped_count, dropped_count, *null_counts = report_df.selectExpr(
            "count_if(outcome != 'ok')", *sum_exprs
        ).first()
        if skipped_count:
            sample_rows = (
                report_df.filter("outcome != 'ok'")
                .orderBy(*REQUEST_KEY)
                .take(_MAX_NAMES_PER_WARNING)
            )
            names = [f"{row.city_query!r} ({row.outcome})" for row in sample_rows] + [
                "…"
            ] * (skipped_count > len(sample_rows))
            log.warning("skipped %d of the cities: %s", skipped_count, ", ".join(names))
    if dropped_count:
        log.warning("dropped %d row(s) without a readable time", dropped_count)
    if missing := [
        f"{count} of {measure}"
        for measure, count in zip(NULL_COUNTS.values(), null_counts)
        if count
    ]:
        log.warning("readings still missing after cleaning: %s", ", ".join(missing))


def read_city_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read all city reports written to ``folder``."""
    return spark.read.parquet(dataset_path(folder, CITY_REPORTS))
