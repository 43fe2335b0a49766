"""Deduplication of an observations table that stores every load, keeping one version of each city-hour.

The row with the latest ``ingested_at`` is kept. Ties within a load are broken by the remaining columns in
schema order, so the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.sql import exprs
from skyledger.operators.rows import max_row_per_key
from skyledger.operators.sizing import (
    DATED_HOUR_KEY,
    repartition_with_local_dedup,
    find_hot_keys,
    apply_and_partition_by_date,
    in_date_ranges,
    in_ranges,
    range_partition_count,
    task_count,
)
from skyledger.operators.skew import salted_join
from skyledger.schemas import HOUR_KEY, OBSERVATION_COLUMNS, PLACE_COLUMNS, SITE_KEY
from skyledger.scratch import materialize

_TIME_PARTS = ["date", "hour_of_day"]
_TIE_BREAKERS = [
    name
    for name in OBSERVATION_COLUMNS
    if name not in (*HOUR_KEY, *_TIME_PARTS, "ingested_at")
]


def tie_breakers(columns: Sequence[str]) -> list[str]:
    """Return the tie-breaker columns needed to make the values of ``columns`` deterministic.

    Columns after the last requested one only break ties between rows that match on all requested columns,
    so they need not be read or shuffled.
    """
    # The rain flag is derived from precipitation, which comes much earlier in the tie-break order.
    required = {
        "precipitation" if name == "is_rainy_hour" else name for name in columns
    }
    prefix_length = max(
        (
            position
            for position, name in enumerate(_TIE_BREAKERS, 1)
            if name in required
        ),
        default=0,
    )
    return _TIE_BREAKERS[:prefix_length]


def _max_row_per_hour(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], by_date: bool = False
) -> DataFrame:
    """Apply ``max_row_per_key`` for a ``key`` within the city-hour, bounding the number of rows in each sort.

    Hot keys too large for one range partition are spread across all tasks, each of which emits its local maximum.
    """
    num_tasks = task_count(rows)
    # Rows being written carry every column, so a hot key on top of a full partition would use a lot of memory.
    hot_keys = find_hot_keys(rows, HOUR_KEY, strict=by_date)

    def range_partition(df: DataFrame) -> DataFrame:
        return (
            in_date_ranges(df, num_tasks)
            if by_date
            else in_ranges(df, HOUR_KEY, num_tasks)
        )

    if not num_tasks or hot_keys.isEmpty():
        return max_row_per_key(range_partition(rows), key, order_by)
    hot_keys = materialize(hot_keys).hint("broadcast")
    join_condition = [rows[name].eqNullSafe(hot_keys[name]) for name in HOUR_KEY]
    regular_rows = range_partition(rows.join(hot_keys, join_condition, "anti"))
    skewed_rows = repartition_with_local_dedup(
        rows.join(hot_keys, join_condition, "semi"), num_tasks
    )
    return max_row_per_key(regular_rows, key, order_by).unionByName(
        max_row_per_key(skewed_rows, key, order_by)
    )


def newest_versions(
    observations: DataFrame,
    *columns: str,
    then_by: Sequence[str] = (),
    by_date: bool = False,
) -> DataFrame:
    """Return the latest row per city-hour with its key and ``columns``, or all 19 columns by default.

    The ``then_by`` columns are appended to the output and act as final tie-breakers. With ``by_date``, the
    deduplication shuffle also partitions the rows by date for writing.
    """
    output_columns = [*HOUR_KEY, *columns] if columns else OBSERVATION_COLUMNS
    # The date is derived from the timestamp. Including it in the key lets date filters be pushed down to the scan.
    key = [*HOUR_KEY, "date"] if "date" in output_columns else HOUR_KEY
    if by_date:
        key = DATED_HOUR_KEY
    order_by = ["ingested_at", *tie_breakers(output_columns), *then_by]
    projected = observations.select(*dict.fromkeys([*output_columns, *key, *order_by]))
    return _max_row_per_hour(projected, key, order_by, by_date).select(
        *output_columns, *then_by
    )


def latest_versions_by_date(observations: DataFrame) -> DataFrame:
    """Return the latest row per city-hour with all columns, partitioned by date for writing."""
    order_by = ["ingested_at", *tie_breakers(OBSERVATION_COLUMNS)]
    projected = observations.select(*OBSERVATION_COLUMNS)
    return apply_and_partition_by_date(
        projected, lambda df: max_row_per_key(df, DATED_HOUR_KEY, order_by)
    )


def newest_versions_with_copies(observations: DataFrame) -> DataFrame:
    """Return the latest row per city-hour with all columns, plus the key's stored row count as ``copies``."""
    order_by = ["ingested_at", *_TIE_BREAKERS]
    return (
        observations.groupBy(*HOUR_KEY, *_TIME_PARTS)
        .agg(
            *exprs(
                f"max(struct({', '.join(order_by)})) AS newest", "count(*) AS copies"
            )
        )
        .select(
            *(
                f"newest.{name}" if name in order_by else name
                for name in OBSERVATION_COLUMNS
            ),
            "copies",
        )
    )


def latest_versions_by_place(
    observations: DataFrame, place_ids: DataFrame
) -> DataFrame:
    """Return the latest row and ``copies`` count per ``place_id`` and hour, using the place's latest name and site.

    ``place_ids`` maps each city name and site to its ``place_id``.
    """
    join_key = ["city", *SITE_KEY]
    order_by_sql = ", ".join(
        [
            "ingested_at",
            *(name for name in OBSERVATION_COLUMNS if name != "ingested_at"),
        ]
    )
    current_sql = f"max(struct(ingested_at, {', '.join(PLACE_COLUMNS)})) OVER (PARTITION BY place_id) AS current"
    last_loads = observations.groupBy(*PLACE_COLUMNS).agg(
        *exprs("max(ingested_at) AS ingested_at")
    )
    place_lookup = materialize(
        last_loads.join(place_ids, join_key)
        .selectExpr(*join_key, "place_id", current_sql)
        .dropDuplicates(join_key)
    )
    joined = salted_join(observations, place_lookup, join_key, "date, ingested_at")
    columns = (
        f"current.{name}" if name in PLACE_COLUMNS else name
        for name in OBSERVATION_COLUMNS
    )
    return (
        in_ranges(
            joined,
            ["place_id", "timestamp"],
            range_partition_count(observations, HOUR_KEY),
        )
        .groupBy("place_id", "timestamp")
        .agg(
            *exprs(
                f"max(struct({order_by_sql})) AS newest",
                "first(current) AS current",
                "count(*) AS copies",
            )
        )
        .select("place_id", "newest.*", "current", "copies")
        .select("place_id", *columns, "copies")
    )


def max_row_per_site_time(
    observations: DataFrame, time: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each site and ``time``."""
    # Range-partition on the site's hash, since partitioning on doubles would cause a second shuffle for the window.
    hashed = observations.selectExpr("*", "xxhash64(latitude, longitude) AS _site")
    key = ["_site", *time]
    return max_row_per_key(in_ranges(hashed, key), [*key, *SITE_KEY], order_by).drop(
        "_site"
    )


def latest_site_readings(observations: DataFrame, measure: str) -> DataFrame:
    """Return the latest non-null ``measure`` per site and hour, ignoring city name. Ties keep the highest value."""
    non_null = observations.filter(f"{measure} IS NOT NULL")
    return max_row_per_site_time(
        non_null, ["timestamp"], ["ingested_at", measure]
    ).select(*SITE_KEY, "timestamp", measure)
