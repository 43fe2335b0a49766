"""Column expressions and DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    translate,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def whole_text(column: Column | str = "text") -> Column:
    """Return ``column`` as valid UTF-8, with nulls replaced by the empty string."""
    return make_valid_utf8(coalesce(column, lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for each array element."""
    return F.transform(array(value), lambda x: body(x))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    The struct is evaluated once per row, even if downstream steps filter on its fields.
    """
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, explode(array(struct_col)))
    return df.withColumns(
        {name: col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def apply_to_columns(
    df: DataFrame, columns: Sequence[str], transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which may filter rows and modify ``columns``.

    Other columns pass through unchanged, and any new columns are dropped.
    """
    aliases = [name if name in columns else temp_column_name() for name in df.columns]
    return transform(df.toDF(*aliases)).select(*aliases).toDF(*df.columns)


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id that is consecutive within a partition and stable across task retries."""
    return df.sortWithinPartitions(*df.columns).withColumn(
        "row", monotonically_increasing_id()
    )


def compute_corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Return the document count and total text bytes, which operators use to size their shuffles."""
    doc_count, total_bytes = docs.agg(count("*"), F.sum(octet_length("text"))).first()
    return doc_count, total_bytes or 0


def compute_shard_count(docs: DataFrame, bytes_per_shard: int) -> int:
    """Return the number of shards needed for each to cover at most ``bytes_per_shard`` of the corpus."""
    return 1 + sum(compute_corpus_size(docs)) // bytes_per_shard
