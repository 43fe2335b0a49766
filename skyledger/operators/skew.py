"""Skew-resistant joins, running totals and ranks.

A window function sends all rows for a key to one task. The ordered operators here split each key's
rows into slices, process the slices in parallel, and pass only one or two rows per slice through a
window over the whole key. ``slice_by`` must be a non-null expression that is constant over a contiguous
range of ``order``, such as a timestamp truncated to the minute. ``order`` must have no ties within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_SALT_BUCKETS = 16
_COPIES_PER_CHUNK = 10_000
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_COMBINERS = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def _can_broadcast(rows: DataFrame) -> bool:
    """Whether the planner puts ``rows`` within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold_bytes = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold_bytes
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a smaller ``lookup``, salting the join key with a hash of the ``spread_by`` columns.

    Salting is skipped if the lookup is small enough to broadcast. The salt is a hash, so partitioning
    is deterministic across task retries. It also forces a dedicated shuffle on both sides, which
    adaptive query execution needs in order to split partitions that are still skewed.
    """
    if _can_broadcast(lookup):
        return rows.join(lookup, list(key), how)
    salted_rows = rows.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {_SALT_BUCKETS})) AS _salt"
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted_rows.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def skew_safe_except_all(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Compute ``rows.exceptAll(other)``, distributing heavily duplicated rows across tasks."""
    chunk_end_expr = f"least(_lot + {_COPIES_PER_CHUNK}, _copies) - 1"
    return (
        rows.selectExpr("*", "1 AS _sign")
        .unionByName(other.selectExpr("*", "-1 AS _sign"))
        .groupBy(*rows.columns)
        .agg(expr("sum(_sign) AS _copies"))
        .filter("_copies > 0")
        .selectExpr(
            "*", f"explode(sequence(0, _copies - 1, {_COPIES_PER_CHUNK})) AS _lot"
        )
        .repartition("_lot", *rows.columns)
        .selectExpr("*", f"explode(sequence(_lot, {chunk_end_expr})) AS _copy")
        .select(*rows.columns)
    )


def _over_clause(
    key: Sequence[str], partition_expr: str, order: str | None = None, frame: str = ""
) -> str:
    order_clause = f"ORDER BY {order} {frame}" if order else ""
    return f"OVER (PARTITION BY {', '.join([*key, partition_expr])} {order_clause})"


def with_lag(
    rows: DataFrame,
    name: str,
    value_expr: str,
    *,
    key: Sequence[str],
    order: str,
    slice_by: str,
) -> DataFrame:
    """Add a column ``name`` with ``value_expr`` from the key's previous row, or null for its first row."""
    slice_window = _over_clause(key, "_slice", order)
    boundary_window = _over_clause(key, "IF(_opens OR _closes, NULL, _slice)", order)
    return (
        rows.selectExpr("*", f"{slice_by} AS _slice")
        .selectExpr(
            "*",
            f"lag({value_expr}) {slice_window} AS _inner",
            f"lag(_slice) {slice_window} IS NULL AS _opens",
            f"lead(_slice) {slice_window} IS NULL AS _closes",
        )
        .selectExpr(
            *rows.columns,
            f"IF(_opens, lag({value_expr}) {boundary_window}, _inner) AS {name}",
        )
    )


def with_preceding_aggregate(
    rows: DataFrame,
    name: str,
    agg_function: str,
    value_expr: str,
    *,
    key: Sequence[str],
    order: str,
    slice_by: str,
) -> DataFrame:
    """Add a column ``name`` with the ``sum``, ``min`` or ``max`` of ``value_expr`` over the key's preceding rows.

    A key's first row gets 0 for ``sum`` and null for ``min`` or ``max``.
    """
    slice_window = _over_clause(key, "_slice")
    slice_starts_window = _over_clause(
        key, "IF(_opens, NULL, _slice)", order, _PRECEDING_ROWS_FRAME
    )
    combined_expr = _COMBINERS[agg_function].format(
        f"max(_carried) {slice_window}", "_inner"
    )
    return (
        rows.selectExpr("*", f"{slice_by} AS _slice")
        .selectExpr(
            "*",
            f"{agg_function}({value_expr}) {_over_clause(key, '_slice', order, _PRECEDING_ROWS_FRAME)} AS _inner",
            f"{agg_function}({value_expr}) {slice_window} AS _total",
            f"row_number() {_over_clause(key, '_slice', order)} = 1 AS _opens",
        )
        .selectExpr(
            "*",
            f"IF(_opens, {agg_function}(_total) {slice_starts_window}, NULL) AS _carried",
        )
        .selectExpr(*rows.columns, f"{combined_expr} AS {name}")
    )


def with_rank(
    rows: DataFrame,
    name: str,
    score_column: str,
    *,
    key: Sequence[str] = (),
    spread_by: str,
) -> DataFrame:
    """Add a column ``name`` with each row's rank within its key by descending ``score_column``, as in SQL ``RANK``.

    Scores should be rounded to a few decimal places so that each unit interval has few distinct values.
    Ties are aggregated before sorting. ``rows`` is scanned twice and should be cheap to read.
    """
    score_counts = rows.groupBy(*key, score_column).agg(expr("count(*) AS _tied"))
    cumulative_counts = with_preceding_aggregate(
        score_counts,
        "_above",
        "sum",
        "_tied",
        key=key,
        order=f"{score_column} DESC",
        slice_by=f"floor({score_column})",
    )
    ranks = cumulative_counts.selectExpr(*key, score_column, f"_above + 1 AS {name}")
    return salted_join(rows, ranks, [*key, score_column], spread_by).select(
        *rows.columns, name
    )
