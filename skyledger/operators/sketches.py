"""Approximate aggregations using mergeable sketches: one table scan and a shuffle of a few kilobytes per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from skyledger.functions.sql import exprs

# 2^14 registers take 8 KiB and count distinct values with a standard error of 0.8%.
_HLL_PRECISION = 14

# Pre-merge the scan tasks' sketches into this many groups so that no single task reads them all.
_MERGE_GROUPS = 1024


def _distinct_sketch(columns: str) -> str:
    # Hash first to support multi-column keys and empty strings, which the sketch would otherwise skip.
    return f"hll_sketch_agg(xxhash64({columns}), {_HLL_PRECISION})"


def feels_like_quantiles(
    observations: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each city's p5, p50 and p95 apparent temperature, with a rank error of at most ``rank_error``."""
    quantiles_expr = f"percentile_approx(apparent_temperature_c, array(0.05D, 0.5D, 0.95D), {math.ceil(1 / rank_error)})"
    return (
        observations.filter("apparent_temperature_c IS NOT NULL")
        .groupBy("city")
        .agg(*exprs("count(*) AS readings", f"{quantiles_expr} AS at"))
        .selectExpr(
            "city", "readings", "at[0] AS p05_c", "at[1] AS p50_c", "at[2] AS p95_c"
        )
    )


def duplicate_rate(observations: DataFrame) -> DataFrame:
    """Estimate the fraction of rows per date that duplicate a city-hour."""
    distinct_keys_expr = (
        f"least(hll_sketch_estimate({_distinct_sketch('city, timestamp')}), count(*))"
    )
    return (
        observations.groupBy("date")
        .agg(*exprs("count(*) AS row_count", f"{distinct_keys_expr} AS distinct_keys"))
        .selectExpr("*", "1 - distinct_keys / row_count AS duplicate_share")
    )


def daily_city_sketches(observations: DataFrame) -> DataFrame:
    """Build one bounded-size row per date with HLL sketches of all cities and of rainy cities."""
    city_sketch_expr = _distinct_sketch("city")
    return observations.groupBy("date").agg(
        *exprs(
            f"{city_sketch_expr} AS cities",
            f"{city_sketch_expr} FILTER (WHERE is_rainy_hour) AS rainy_cities",
        )
    )


def trailing_city_coverage(sketches: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Estimate distinct cities and rainy cities over each date in ``sketches`` and its preceding ``lookback_days``."""
    city_count_expr, rainy_count_expr = (
        f"hll_sketch_estimate(hll_union_agg({name}))"
        for name in ("cities", "rainy_cities")
    )
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {lookback_days})) AS age")
        .groupBy(*exprs("date_add(date, age) AS date"))
        .agg(
            *exprs(
                "min(age) AS age",
                "count(*) AS dates_present",
                f"{city_count_expr} AS cities",
                f"{rainy_count_expr} AS rainy",
            )
        )
        .filter("age = 0")
        .selectExpr(
            "date", "dates_present", "cities", "least(rainy, cities) AS rainy_cities"
        )
    )


def most_loaded_cities(observations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: every city with at least ``min_share`` of the stored rows, and none with under half that.

    The frequent-items sketch's error is well below a quarter of ``min_share``, so the threshold is set at
    three quarters of it. Only a bounded number of cities can reach that threshold.
    """
    threshold = 0.75 * min_share
    max_items_tracked = math.ceil(40 / min_share)
    return (
        observations.selectExpr(
            "city", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("merge_group")
        .agg(
            *exprs(
                "count(*) AS rows",
                f"approx_top_k_accumulate(city, {max_items_tracked}) AS sketch",
            )
        )
        # Without a grouping key, a task with no input would emit an empty sketch, which Spark cannot serialise.
        .groupBy(*exprs("true AS everything"))
        .agg(
            *exprs(
                "sum(rows) AS total_rows",
                f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
            )
        )
        .selectExpr(
            "total_rows",
            f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}) AS frequent",
        )
        .selectExpr("inline(frequent) AS (city, estimated_rows)", "total_rows")
        .filter(f"estimated_rows >= {threshold}D * total_rows")
    )
