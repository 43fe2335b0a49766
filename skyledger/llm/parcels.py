"""Utilities for shuffling compressed arrays instead of individual rows.

One row per word takes many times the space of the corpus itself. Instead, each task pre-aggregates a *block* of
documents and emits one row per key *shard*: a message containing compressed arrays. Spark groups the messages
by recipient, and a shard can reply to a block in the same way. Each block sends a key to its shard at most
once, even for hot keys.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.llm.arrays import iter_blocks, release_memory, run_starts
from skyledger.llm.columns import with_row_id
from skyledger.scratch import eager_shuffle_cleanup, scratch_folder

_SCHEMA = "kind string, sender bigint, recipient bigint, content binary"
_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.binary())
_HEADER_FORMAT = "<cq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MESSAGES_PER_BATCH = 1000
_SHARDS_PER_TASK = 4
# Minimum size at which a byte plane benefits from separate entropy coding.
_SEPARATE_CODING_MIN_BYTES = 512
# Messages are already compressed. Each can be megabytes, so Parquet must check the page size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize and compress 1-D arrays by byte plane, so the zero high bytes of small values compress away."""
    size = sum(_HEADER_BYTES + array.nbytes for array in arrays)
    compressor = zstandard.ZstdCompressor(level=1).compressobj(size)
    parts = []
    for array in arrays:
        parts.append(
            compressor.compress(
                struct.pack(_HEADER_FORMAT, array.dtype.char.encode(), len(array))
            )
        )
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            parts.append(compressor.compress(plane.tobytes()))
            if len(plane) >= _SEPARATE_CODING_MIN_BYTES:
                parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, compressor.flush()])


def unpack(content: bytes) -> list[np.ndarray]:
    """Decompress and deserialize the output of ``pack_arrays``."""
    raw = zstandard.decompress(content)
    offset = 0
    arrays = []
    while offset < len(raw):
        dtype_code, length = struct.unpack_from(_HEADER_FORMAT, raw, offset)
        offset += _HEADER_BYTES
        arrays.append(np.empty(length, dtype_code.decode()))
        for plane in arrays[-1].view(np.uint8).reshape(-1, arrays[-1].itemsize).T:
            plane[:] = np.frombuffer(raw, np.uint8, length, offset)
            offset += length
    return arrays


class Message(NamedTuple):
    """A single shuffle row. Blocks are identified by their first row ID, and shards by a zero-based index."""

    kind: str
    sender: int
    recipient: int
    content: bytes

    def arrays(self) -> list[np.ndarray]:
        """Deserialize the payload into arrays."""
        return unpack(self.content)


Inbox = dict[str, list[Message]]


def scatter(
    kind: str, sender: int, recipients: np.ndarray, *arrays: np.ndarray
) -> Iterator[Message]:
    """Split parallel arrays into one message per recipient. Inputs must be sorted by ``recipients``."""
    starts = run_starts(recipients).tolist()
    for start, end in zip(starts, [*starts[1:], len(recipients)]):
        yield Message(
            kind,
            sender,
            int(recipients[start]),
            pack_arrays(*(array[start:end] for array in arrays)),
        )


class MessageBatch:
    """Messages of one kind, deserialized and concatenated in sender order."""

    def __init__(self, messages: list[Message], *default_dtypes: type) -> None:
        payloads = [message.arrays() for message in messages]
        self.senders = np.repeat(
            np.array([m.sender for m in messages], np.int64),
            [len(p[0]) for p in payloads],
        )
        self.arrays = [np.concatenate(parts) for parts in zip(*payloads)] or [
            np.zeros(0, t) for t in default_dtypes
        ]

    def answer(self, kind: str, sender: int, *arrays: np.ndarray) -> Iterator[Message]:
        """Reply to each original sender with its slice of ``arrays``, which must be aligned with this batch."""
        return scatter(kind, sender, self.senders, *arrays)


def _to_record_batches(messages: Iterable[Message]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(messages, _MESSAGES_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), _TYPES)), names=Message._fields
        )


def map_blocks(
    docs: DataFrame,
    block_bytes: int,
    map_fn: Callable[[int, pa.Table], Iterable[Message]],
) -> DataFrame:
    """Return the messages from ``map_fn(block_id, block)`` for each block. Task retries produce the same output."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes):
            yield from _to_record_batches(map_fn(block["row"][0].as_py(), block))

    return with_row_id(docs).mapInArrow(map_partition, _SCHEMA)


def gather(
    reduce_fn: Callable[[int, Inbox], Iterable[pa.RecordBatch]],
    schema: str,
    *message_dfs: DataFrame,
    shards: int,
) -> DataFrame:
    """Group messages by recipient and apply ``reduce_fn(recipient, inbox)``. Each kind is sorted by sender.

    ``shards`` is the approximate number of recipients. If the session has too few shuffle partitions for them, the
    messages are repartitioned so that task size and retry cost do not grow with the corpus.
    """

    def reduce_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = sorted(
            Message(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        inbox = defaultdict(list)
        for message in received:
            inbox[message.kind].append(message)
        yield from reduce_fn(received[0].recipient, inbox)
        release_memory()

    messages = reduce(DataFrame.unionByName, message_dfs).select(*Message._fields)
    if (n_tasks := shards // _SHARDS_PER_TASK) > int(
        messages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        messages = messages.repartition(n_tasks, "recipient")
    return messages.groupBy("recipient").applyInArrow(reduce_group, schema)


def relay(
    reply_fn: Callable[[int, Inbox], Iterable[Message]],
    *message_dfs: DataFrame,
    shards: int,
) -> DataFrame:
    """Run ``gather`` for an intermediate stage that outputs new messages."""
    return gather(
        lambda recipient, inbox: _to_record_batches(reply_fn(recipient, inbox)),
        _SCHEMA,
        *message_dfs,
        shards=shards,
    )


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return only the messages of the given kinds."""
    return messages.filter(col("kind").isin(*kinds))


def swap_sender_recipient(messages: DataFrame) -> DataFrame:
    """Route messages back to their senders, so a shard can recover each block's earlier request."""
    return messages.withColumns(
        {"sender": col("recipient"), "recipient": col("sender")}
    )


def checkpoint_messages(messages: DataFrame) -> DataFrame:
    """Materialize messages in the shared scratch folder, partitioned by kind, and clean up upstream shuffles."""
    spark = messages.sparkSession
    folder = scratch_folder(spark, "parcels")
    with eager_shuffle_cleanup(spark):
        messages.write.options(**_WRITE_OPTIONS).partitionBy("kind").parquet(folder)
    return spark.read.schema(_SCHEMA).parquet(folder)
