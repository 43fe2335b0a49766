"""Conversions between Python values, SQL expression strings and columns."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods such as ``agg`` that do not accept strings."""
    return [expr(expression) for expression in expressions]


def literal(value: str | int | date | datetime | None) -> str:
    """Format a Python value as a SQL literal. Datetimes must be naive and undergo no time zone conversion."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            raise ValueError(f"expected a zone-less time, got {value}")
        return f"TIMESTAMP_NTZ'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        # Escape the brace because Spark substitutes ${...} variables even inside quotes.
        escaped = (
            value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\u007b")
        )
        return f"'{escaped}'"
    return str(value)


def is_in(expression: str, values: Iterable[str | int | date]) -> str:
    """Build an ``IN`` predicate for ``expression``, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(literal(value) for value in values)
    return f"{expression} IN ({in_list})" if in_list else "false"


def create_single_row_df(
    spark: SparkSession, schema: StructType, *values: str | int | date | datetime | None
) -> DataFrame:
    """Create a single-row DataFrame from literals without starting a Python worker."""
    pairs = zip(values, schema, strict=True)
    cast_exprs = (
        f"CAST({literal(value)} AS {field.dataType.simpleString()}) AS {field.name}"
        for value, field in pairs
    )
    return spark.sql(f"SELECT {', '.join(cast_exprs)}")
