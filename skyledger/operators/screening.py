"""Mask stored readings that fail data quality checks and flag the reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skyledger.functions.clock import plus_hours
from skyledger.functions.labels import UNKNOWN
from skyledger.operators.quality import range_violations
from skyledger.operators.series import stuck_temperature_runs, temperature_spikes
from skyledger.operators.sizing import (
    DATED_HOUR_KEY,
    apply_and_partition_by_date,
    repartition_by_key,
    task_count,
)
from skyledger.operators.skew import salted_join
from skyledger.schemas import HOUR_KEY, OBSERVATION_COLUMNS, SITE_KEY
from skyledger.scratch import materialize

_READING_COLUMNS = [*SITE_KEY, "timestamp", "temperature_c"]
_FAULT_BITS = {"stuck": 1, "spike": 2, "neighbour": 4}


def _detect_faults(hourly_df: DataFrame, neighbour_outliers: DataFrame) -> DataFrame:
    """Return one row per city-hour and failed check (stuck, spike or neighbour), with the check's bit in ``fault``."""
    non_null_readings = hourly_df.filter("temperature_c IS NOT NULL")
    series = repartition_by_key(
        non_null_readings.select(*HOUR_KEY, "temperature_c").dropna(subset=HOUR_KEY),
        ["city"],
        task_count(hourly_df),
    )
    stuck_faults = (
        stuck_temperature_runs(series)
        .selectExpr("city", "start_time", "explode(sequence(0, hours - 1)) AS step")
        .selectExpr(
            "city",
            f"{plus_hours('start_time', 'step')} AS timestamp",
            f"{_FAULT_BITS['stuck']} AS fault",
        )
    )
    spike_faults = temperature_spikes(series).selectExpr(
        *HOUR_KEY, f"{_FAULT_BITS['spike']} AS fault"
    )
    outlier_readings = salted_join(
        non_null_readings,
        neighbour_outliers.select(*_READING_COLUMNS),
        _READING_COLUMNS,
        "city",
        "left_semi",
    )
    faults = stuck_faults.union(spike_faults).union(
        outlier_readings.selectExpr(*HOUR_KEY, f"{_FAULT_BITS['neighbour']} AS fault")
    )
    return faults.selectExpr("*", "CAST(timestamp AS date) AS date")


def _with_fault_mask(hours_and_faults: DataFrame) -> DataFrame:
    """Combine each city-hour's fault bits into a ``faults`` bitmask and keep only the observation rows."""
    fault_mask_expr = (
        f"bit_or(fault) OVER (PARTITION BY {', '.join(DATED_HOUR_KEY)}) AS faults"
    )
    return hours_and_faults.selectExpr("*", fault_mask_expr).filter("fault IS NULL")


def screen_readings(hourly_df: DataFrame, neighbour_outliers: DataFrame) -> DataFrame:
    """Mask invalid values in ``hourly_df`` (one row per city-hour) and list the failed checks in ``flags``.

    All checks run on the original values. No rows are dropped and no values are estimated. ``hourly_df`` is
    scanned several times and should be cheap to read. Full rows are shuffled only to attach their faults and
    to partition by date.
    """
    faults = materialize(_detect_faults(hourly_df, neighbour_outliers))
    flagged_df = apply_and_partition_by_date(
        hourly_df.unionByName(faults, allowMissingColumns=True), _with_fault_mask
    )

    checks = range_violations(
        "temperature_c", "relative_humidity_pct", "precipitation", "windspeed_kmh"
    )
    checks |= {name: f"(faults & {bit}) > 0" for name, bit in _FAULT_BITS.items()}
    is_invalid_temperature = f"{checks['temperature']} OR faults > 0"
    replacements = {
        "temperature_c": (is_invalid_temperature, "NULL"),
        "feels_like_delta": (is_invalid_temperature, "NULL"),
        "relative_humidity_pct": (checks["humidity"], "NULL"),
        "precipitation": (checks["precipitation"], "0D"),
        "windspeed_kmh": (checks["wind"], "NULL"),
        "wind_category": (f"windspeed_kmh IS NULL OR {checks['wind']}", f"'{UNKNOWN}'"),
        "heat_index_category": ("apparent_temperature_c IS NULL", f"'{UNKNOWN}'"),
    }
    replacement_exprs = {
        name: f"IF({condition}, {value}, {name}) AS {name}"
        for name, (condition, value) in replacements.items()
    }
    flag_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    columns = (replacement_exprs.get(name, name) for name in OBSERVATION_COLUMNS)
    return flagged_df.selectExpr(*columns, f"concat_ws(',', {flag_exprs}) AS flags")
