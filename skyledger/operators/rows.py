"""Shared helpers for selecting rows per key and evaluating parsing expressions once per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: str, limit: int, rank_column: str
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_column``.

    Spark applies the limit within each input partition before the shuffle, so a hot key shuffles at most
    ``limit`` rows per partition.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order}) AS {rank_column}"
    return df.selectExpr("*", row_number_expr).filter(f"{rank_column} <= {limit}")


def first_row_per_key(df: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Return the first row per key by ``order``."""
    return top_n_per_key(df, key, order, 1, "_place").drop("_place")


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order_columns`` descending, nulls last."""
    return first_row_per_key(
        df, key, ", ".join(f"{name} DESC" for name in order_columns)
    )


def with_parsed(df: DataFrame, **column_exprs: str) -> DataFrame:
    """Add columns from expensive expressions, evaluating each only once per row.

    Wrapping them in a single-row generator stops the optimizer from inlining them into downstream filters.
    """
    fields = ", ".join(
        f"{expression} AS {name}" for name, expression in column_exprs.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")
