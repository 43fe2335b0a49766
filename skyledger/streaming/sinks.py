"""Idempotent streaming sinks that apply each micro-batch exactly once, even if it is redelivered."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from skyledger.scratch import staged
from skyledger.sources.tables import Table
from skyledger.streaming.keyed import KeyedTable


class StreamJob(NamedTuple):
    """A configured stream writer and its target table."""

    writer: DataStreamWriter
    table: Table | KeyedTable


def append_to(table: Table, df: DataFrame, spread_by: Sequence[str] = ()) -> StreamJob:
    """Append through Spark's file sink, whose metadata log commits each batch atomically and exactly once.

    This stream must be the table's only writer: readers use that log and would not see other writes. The files
    cannot be compacted later, so rows are first repartitioned to one task per core. They are hashed on ``spread_by``
    (all columns by default) rather than the partition column, because a batch may be skewed towards one partition.
    """
    conformed = df.to(table.schema.toNullable())
    repartitioned = conformed.repartition(
        table.spark.sparkContext.defaultParallelism, *(spread_by or conformed.columns)
    )
    writer = repartitioned.writeStream.format("parquet").partitionBy(table.partition_by)
    return StreamJob(writer.option("path", table.base_folder), table)


def _foreach_batch(
    table: KeyedTable, updates: DataFrame, write_batch: Callable[[int, DataFrame], None]
) -> StreamJob:
    def process_batch(changes: DataFrame, batch_id: int) -> None:
        table.claim(
            changes.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        write_batch(batch_id, changes)

    return StreamJob(
        updates.writeStream.outputMode("update").foreachBatch(process_batch), table
    )


def upsert_into(table: KeyedTable, updates: DataFrame) -> StreamJob:
    """Upsert the aggregate rows updated by each micro-batch."""
    return _foreach_batch(table, updates, table.write)


def merge_into(
    table: KeyedTable,
    updates: DataFrame,
    on: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ranged: bool = False,
) -> StreamJob:
    """Write the changes from ``merge_fn(stored, incoming)``, where ``stored`` matches the batch on the ``on`` columns.

    Set ``ranged`` if ``merge_fn`` range-partitions its rows by the table's partition column. That requires counting
    and sampling them, so ``stored`` is looked up once and staged. The changes are written without another shuffle.
    """
    maybe_staged = staged if ranged else nullcontext

    def merge_batch(batch_id: int, changes: DataFrame) -> None:
        with staged(changes) as incoming, maybe_staged(
            table.before(batch_id, incoming, on)
        ) as stored:
            table.write(batch_id, merge_fn(stored, incoming), gathered=ranged)

    return _foreach_batch(table, updates, merge_batch)
