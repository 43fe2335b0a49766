"""Table maintenance operations. Each rewrites only the affected date partitions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from skyledger.functions.clock import utc_today
from skyledger.functions.labels import UNKNOWN
from skyledger.functions.sql import literal
from skyledger.operators.planning import DEFAULT_DAYS_BACK
from skyledger.operators.sizing import target_parallelism, task_count
from skyledger.operators.versions import latest_versions_by_date
from skyledger.schemas import HOUR_KEY
from skyledger.scratch import materialize
from skyledger.sources.tables import Table

_LABELLED_READINGS = {
    "heat_index_category": "apparent_temperature_c",
    "wind_category": "windspeed_kmh",
}


def is_settled(as_of: date | None = None) -> str:
    """Return a SQL predicate for rows dated before the default lookback window."""
    return f"date < {literal((as_of or utc_today()) - timedelta(DEFAULT_DAYS_BACK))}"


def compact_settled_dates(table: Table, as_of: date | None = None) -> list[date]:
    """Deduplicate settled partitions, keeping the latest version of each city-hour. Returns the dates rewritten."""
    settled_df = table.read().filter(is_settled(as_of))
    with target_parallelism(table.spark, task_count(settled_df)):
        dates = sorted(
            table.partitions_of(
                settled_df.groupBy("date", *HOUR_KEY).count().filter("count > 1")
            )
        )
    if dates:
        table.replace(
            latest_versions_by_date(table.read_partitions(dates)), gathered=True
        )
    return dates


def _repair_labels(observations: DataFrame) -> DataFrame:
    """Label null readings ``unknown``, keeping each label's previous value in a preceding ``old_`` column."""
    columns = []
    for label, reading in _LABELLED_READINGS.items():
        columns += [
            f"{label} AS old_{label}",
            f"IF({reading} IS NULL, '{UNKNOWN}', {label}) AS {label}",
        ]
    return observations.selectExpr(
        f"* EXCEPT ({', '.join(_LABELLED_READINGS)})", *columns
    )


def relabel_missing_readings(table: Table) -> DataFrame:
    """Backfill the ``unknown`` label for null readings that were loaded as ``cold`` or ``storm``.

    Returns the changed rows with their old and new labels.
    """
    label_columns = [
        name for label in _LABELLED_READINGS for name in (f"old_{label}", label)
    ]
    predicates = (
        f"{reading} IS NULL AND {label} != '{UNKNOWN}'"
        for label, reading in _LABELLED_READINGS.items()
    )
    mislabelled_df = table.read().filter(" OR ".join(predicates))
    changes = materialize(
        _repair_labels(mislabelled_df).select(
            "date", *HOUR_KEY, "ingested_at", *label_columns
        )
    )
    if dates := table.partitions_of(changes):
        table.replace(_repair_labels(table.read_partitions(dates)))
    return changes.drop("date")
