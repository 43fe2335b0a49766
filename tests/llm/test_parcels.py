"""Test array serialization, shuffle sizing, and block determinism across task retries."""

import numpy as np
from pyspark.sql.functions import rand, spark_partition_id

from skyledger.llm.parcels import Message, map_blocks, pack_arrays, relay, unpack
from tests.llm.corpora import documents, read_fixture_rows
from tests.support import collect_tuples


def test_pack_arrays_round_trips_and_compresses_small_integers():
    rng = np.random.default_rng(1)
    small_ints = rng.integers(0, 200, 10_000)
    arrays = [
        small_ints,
        small_ints[::3].astype(np.uint16),
        np.zeros(0, np.int32),
        rng.random(5),
        np.array([True, False]),
    ]
    for actual, expected in zip(unpack(pack_arrays(*arrays)), arrays, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)
    assert len(pack_arrays(small_ints)) < 1.1 * len(small_ints)


def test_task_count_exceeds_session_shuffle_partitions_with_many_shards(spark):
    def send(address, block):
        return (Message("greeting", address, shard, b"") for shard in range(100))

    messages = map_blocks(
        documents(spark, [{"text": "one"}]).select("text"), 1000, send
    )
    responses = relay(lambda shard, inbox: inbox["greeting"], messages, shards=100)
    shards, partition_ids = zip(
        *collect_tuples(responses.select("recipient", spark_partition_id()))
    )
    assert sorted(shards) == list(range(100)) and len(set(partition_ids)) > 20


def test_blocks_are_independent_of_row_order_within_partition(spark):
    def send(address, block):
        yield Message("ids", address, 0, repr(block["doc_id"].to_pylist()).encode())

    docs = documents(spark, read_fixture_rows()).select("doc_id", "text")
    first_run, second_run = (
        collect_tuples(map_blocks(docs.sortWithinPartitions(rand(seed)), 50_000, send))
        for seed in (1, 2)
    )
    assert first_run == second_run and len(first_run) > 5
