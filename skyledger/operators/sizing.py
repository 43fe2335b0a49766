"""Size the partitions of large inputs by row count.

Spark sizes tasks by compressed bytes. A weather row takes a few bytes on disk but on the order of a hundred in a
sort, so one task can hold gigabytes. These helpers do not affect results, and small inputs use Spark's own sizing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import HOUR_KEY
from skyledger.session import temporary_settings, get_missing_defaults

DATED_HOUR_KEY = ["date", *HOUR_KEY]
ROWS_PER_TASK = 500_000

# Up to this many partitions, Spark streams shuffle output to disk; above it, Spark buffers and spills.
# Tasks therefore grow to 4x their target size before the partition count exceeds this threshold.
_STREAMING_PARTITIONS = 200
_STRETCH = 4

_SAMPLES_PER_TASK = 200


def task_count(rows: DataFrame) -> int:
    """Return the target task count for ``rows``, or 0 for a small input. ``rows`` should be cheap to count."""
    estimated_tasks = rows.count() / ROWS_PER_TASK
    if estimated_tasks <= 2:
        return 0
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        cores,
        min(ceil(estimated_tasks), _STREAMING_PARTITIONS),
        ceil(estimated_tasks / _STRETCH),
    )


def find_hot_keys(
    rows: DataFrame, key: Sequence[str], strict: bool = False
) -> DataFrame:
    """Use a sample to find ``key`` values with too many rows for one task. There are fewer hot keys than tasks.

    ``strict`` lowers the threshold to a quarter of ``ROWS_PER_TASK``, which may yield a few hot keys per task.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK)
    key_counts = rows.select(*key).sample(sample_fraction, seed=0).groupBy(*key).count()
    return key_counts.filter(
        f"count > {(1 / _STRETCH if strict else _STRETCH) * ROWS_PER_TASK * sample_fraction}"
    ).select(*key)


def range_partition_count(rows: DataFrame, key: Sequence[str]) -> int:
    """Return ``task_count``, or 0 if sampling finds a hot key.

    Hot keys are better reduced map-side, within each input partition, as Spark does when it plans the shuffle.
    """
    tasks = task_count(rows)
    return tasks if tasks and find_hot_keys(rows, key).isEmpty() else 0


def in_ranges(
    rows: DataFrame, key: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Range-partition by ``key`` so that windows and aggregations within a key need no further shuffle.

    Adjacent rows stay colocated, which improves compression and downstream partial aggregation.
    """
    tasks = range_partition_count(rows, key) if tasks is None else tasks
    return rows.repartitionByRange(tasks, *key) if tasks else rows


def in_date_ranges(rows: DataFrame, tasks: int) -> DataFrame:
    """Range-partition by ``DATED_HOUR_KEY``, even for small inputs, so each date spans few tasks and output files."""
    return (
        in_ranges(rows, DATED_HOUR_KEY, tasks)
        if tasks
        else rows.repartitionByRange(*DATED_HOUR_KEY)
    )


def repartition_by_key(rows: DataFrame, key: Sequence[str], tasks: int) -> DataFrame:
    """Hash-partition by ``key`` into ``tasks`` partitions (from ``task_count``). Rows per key must be bounded."""
    return rows.repartition(tasks, *key) if tasks else rows


def repartition_with_local_dedup(rows: DataFrame, tasks: int) -> DataFrame:
    """Repartition evenly into ``tasks`` partitions, deduplicating within each input partition without sorting.

    The partition key is a hash, so partitioning is deterministic across task retries.
    """
    hashed_df = rows.selectExpr("*", "xxhash64(*, spark_partition_id()) AS _lot")
    repartitioned_df = repartition_by_key(hashed_df, ["_lot"], tasks).selectExpr(
        "*", "struct(*) AS _values"
    )
    # Compare doubles only inside the struct, because grouping on a double column normalizes -0.0 to 0.0.
    return repartitioned_df.dropDuplicates(
        [name for name, dtype in repartitioned_df.dtypes if dtype != "double"]
    ).select(*rows.columns)


def apply_and_partition_by_date(
    rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which operates within ``DATED_HOUR_KEY`` groups, and partition by date for writing.

    On a large input, both steps share one shuffle.
    """
    if tasks := range_partition_count(rows, DATED_HOUR_KEY):
        return transform(in_ranges(rows, DATED_HOUR_KEY, tasks))
    return transform(rows).hint("rebalance", "date")


def target_parallelism(spark: SparkSession, tasks: int) -> AbstractContextManager[None]:
    """Return a context manager in which large scans and shuffles use roughly ``tasks`` tasks or more."""
    if not tasks:
        return nullcontext()
    config_keys = ("spark.sql.files.minPartitionNum", "spark.sql.shuffle.partitions")
    settings = {
        name: str(max(tasks, int(spark.conf.get(name, None) or 0)))
        for name in config_keys
    }
    advisory_size_setting = get_missing_defaults(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    )
    return temporary_settings(spark, settings | advisory_size_setting)
