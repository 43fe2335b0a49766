"""Helpers for starting streaming queries and replaying stored data through them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from skyledger.scratch import scratch_folder
from skyledger.session import temporary_settings, get_missing_defaults
from skyledger.sources.tables import Table, Warehouse
from skyledger.streaming.keyed import KeyedTable
from skyledger.streaming.sinks import StreamJob

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Weather data takes a few bytes per row in Parquet, so this is about a million rows per core.
_BATCH_BYTES_PER_CORE = 8 << 20


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using an explicit schema and a bounded batch size.

    A backlog is split across as many micro-batches as needed. The default batch size scales with the core count.
    """
    bytes_per_batch = (
        bytes_per_batch or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(folder)
    )


def start(job: StreamJob, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Start a job from its checkpoint, with a trigger interval such as ``"5 minutes"`` or else ``availableNow``.

    The first run fixes the number of state partitions: ``spark.sql.shuffle.partitions`` if set,
    otherwise one per core.
    """
    spark = job.table.spark
    defaults = {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with temporary_settings(spark, get_missing_defaults(spark, defaults)):
        return (
            job.writer.option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def replay(
    job_factory: Callable[..., StreamJob],
    warehouse: Warehouse,
    *inputs: DataFrame,
    arrival: str,
    num_chunks: int = 3,
) -> Table | KeyedTable:
    """Replay stored rows through a job in out-of-order chunks, one stream per input, and return its table.

    Rows with the same ``arrival`` value go in the same chunk. The job stops after each chunk and
    restarts from its checkpoint for the next, simulating scheduled runs.
    """
    spark = warehouse.spark
    folder = scratch_folder(spark, "replay")
    sources = {f"{folder}/inbox-{index}": df for index, df in enumerate(inputs)}
    # Micro-batches read whole files, so limit each file to about the per-core batch size.
    file_size_settings = {
        "spark.sql.files.maxPartitionBytes": str(num_chunks * _BATCH_BYTES_PER_CORE)
    }
    job = None
    for chunk in range(num_chunks):
        for path, df in sources.items():
            with temporary_settings(spark, file_size_settings):
                df.filter(
                    f"pmod(xxhash64({arrival}), {num_chunks}) = {chunk}"
                ).write.parquet(path, mode="append")
        job = job or job_factory(
            warehouse,
            *(
                read_landing_stream(spark, path, df.schema)
                for path, df in sources.items()
            ),
        )
        start(job, f"{folder}/checkpoint").awaitTermination()
    spark.catalog.refreshTable(job.table.name)
    return job.table
