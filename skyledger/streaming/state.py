"""Watermarking and deduplication helpers for stateful streams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.functions.clock import epoch_hours
from skyledger.session import runs_on_executors


def with_event_time(df: DataFrame, time_expr: str, horizon: str | None) -> DataFrame:
    """Add ``event_time``, which is ``time_expr`` truncated to the hour, for use in a state key.

    A ``horizon`` such as ``"70 days"`` sets the watermark delay: state older than the watermark is evicted
    and input older than it is dropped. Without one, all state is retained and all input is processed.
    """
    events = df.selectExpr(
        "*", f"timestamp_seconds({epoch_hours(time_expr)} * 3600) AS event_time"
    )
    return events.withWatermark("event_time", horizon) if horizon else events


@runs_on_executors
def _distinct_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        yield from table.group_by(table.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def deduplicate_stream(
    df: DataFrame, key: Sequence[str], time_expr: str, horizon: str | None
) -> DataFrame:
    """Keep the first row for each key and add its ``event_time``. The key must determine ``time_expr``.

    Streaming deduplication has no map-side combine, so a heavily duplicated row would skew the shuffle
    towards one task. Dropping exact duplicates within each Arrow batch first prevents that.
    """
    pre_deduplicated = df.mapInArrow(_distinct_within_batches, df.schema)
    return with_event_time(pre_deduplicated, time_expr, horizon).dropDuplicates(
        [*key, "event_time"]
    )
