"""Merge-on-read keyed tables whose write cost scales with the changes rather than the table size.

Each micro-batch appends its changed rows to a changelog, tagged with the batch ID. A view named after the table
exposes the latest row per key. Partitions that consist mostly of superseded rows are compacted periodically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import folders
from skyledger.functions.sql import exprs
from skyledger.operators.rows import max_row_per_key
from skyledger.operators.sizing import repartition_by_key, task_count
from skyledger.schemas import schema_of
from skyledger.sources.tables import Table, Warehouse

_BATCHES_PER_COMPACTION = 100


@dataclass(frozen=True)
class KeyedTable:
    """A view (``name``) over a changelog (``log``). The ``key`` must be non-null and determine the log's partition.

    The log is shuffled by the key, or by ``shuffle_by``: columns derived from the key that co-locate a bounded
    number of similar rows for better compression.
    """

    name: str
    log: Table
    key: Sequence[str]
    shuffle_by: Sequence[str] = ()

    @classmethod
    def open(
        cls,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: str,
        shuffle_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Open the table, creating the ``<name>_changes`` changelog and the view if they do not exist."""
        metadata_fields = schema_of(stream_batch="bigint", removed="boolean")
        log = warehouse.table(
            f"{name}_changes", StructType([*schema, *metadata_fields]), partition_by
        )
        table = cls(f"`{warehouse.namespace}`.`{name}`", log, key, shuffle_by)
        # Include the partition column in the window keys so that filters on it are pushed down to the scan.
        row_number = f"row_number() OVER (PARTITION BY {', '.join([*key, partition_by])} ORDER BY stream_batch DESC)"
        history = (
            f"(SELECT /*+ REPARTITION({', '.join(shuffle_by)}) */ * FROM {log.name})"
            if shuffle_by
            else log.name
        )
        warehouse.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {table.name} AS SELECT {', '.join(schema.names)}"
            f" FROM (SELECT *, {row_number} AS age FROM {history}) WHERE age = 1 AND NOT removed"
        )
        return table

    @property
    def spark(self) -> SparkSession:
        """The session that the table was opened in."""
        return self.log.spark

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.spark.table(self.name)

    def claim(self, stream_id: str) -> None:
        """Register the stream as the table's only writer, or raise if another stream owns it.

        A different stream would restart the batch IDs and lack the state that produced the existing rows.
        """
        owners = folders.suffixes(self.spark, f"{self.log.root}/streams", "")
        if not owners:
            folders.make_dirs(self.spark, f"{self.log.root}/streams/{stream_id}")
        elif owners != [stream_id]:
            raise ValueError(f"{self.name} is kept by a stream with another checkpoint")

    def before(self, batch_id: int, changes: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the rows that match ``changes``, as they were before ``batch_id``.

        The join columns ``on`` must be determined by the key.
        """
        history = self.log.read_partitions(self.log.partitions_of(changes))
        if self.shuffle_by:
            # Pin the join's partition count: coalescing by compressed size would put too many rows in each task.
            num_partitions = (
                task_count(history) or self.spark.sparkContext.defaultParallelism
            )
            changes = repartition_by_key(
                changes.select(*on).distinct(), on, num_partitions
            )
        return self._newest(
            history.join(changes, list(on), "left_semi"), batch_id, on
        ).drop("stream_batch", "removed")

    def write(self, batch_id: int, changes: DataFrame, gathered: bool = False) -> None:
        """Idempotently write a batch's changes. A row with ``removed`` set to true is a tombstone for its key.

        See ``Table.append`` for ``gathered``.
        """
        if batch_id and not batch_id % _BATCHES_PER_COMPACTION:
            self.compact(batch_id)
        default_cols = [] if "removed" in changes.columns else ["false AS removed"]
        log_rows = changes.selectExpr(
            "*", f"{batch_id}L AS stream_batch", *default_cols
        )
        if gathered:
            self.log.append(log_rows, gathered)
        else:
            self.log.append(log_rows)

    def compact(self, batch_id: int) -> None:
        """Compact recently written partitions in which at least half the rows are superseded or there are many files.

        Call this just before writing ``batch_id``.
        """
        recent_changes = self.log.read().filter(
            f"stream_batch >= {batch_id - _BATCHES_PER_COMPACTION}"
        )
        is_mostly_superseded = (
            f"count(*) >= 2 * approx_count_distinct(xxhash64({', '.join(self.key)}))"
        )
        is_fragmented = f"approx_count_distinct(file) >= {_BATCHES_PER_COMPACTION}"
        to_compact = (
            self.log.read_partitions(self.log.partitions_of(recent_changes))
            .selectExpr("*", "input_file_name() AS file")
            .groupBy(self.log.partition_by)
            .agg(*exprs(f"{is_mostly_superseded} OR {is_fragmented} AS untidy"))
            .filter("untidy")
        )
        if partitions := self.log.partitions_of(to_compact):
            self.log.replace(
                self._newest(self.log.read_partitions(partitions), batch_id)
            )

    def _newest(
        self, history: DataFrame, batch_id: int, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest row per key before ``batch_id``, excluding deleted keys.

        Rows from ``batch_id`` itself are left over from a failed attempt and are ignored.
        """
        # Include the join keys in the window keys to avoid another shuffle after the join.
        key = list(dict.fromkeys([*join_keys, *self.key]))
        return max_row_per_key(
            history.filter(f"stream_batch < {batch_id}"), key, ["stream_batch"]
        ).filter("NOT removed")
