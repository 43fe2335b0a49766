"""Test bin completion against exhaustive search and packed sequences against the reference tokenizer."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from skyledger.llm import plans
from skyledger.llm.bin_completion import (
    best_fit_decreasing,
    pack_by_bin_completion,
    bin_count_lower_bound,
)
from skyledger.llm.packing import pack_documents
from skyledger.llm.pretokens import get_vocabulary_path
from tests.llm.corpora import (
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    make_document_rows,
)
from tests.support import assert_rows_equal, data_dir, collect_tuples


def min_bin_count(sizes, capacity):
    @cache
    def search(remaining, free_space):
        bin_counts = [
            search(remaining[:i] + remaining[i + 1 :], free_space - size)
            for i, size in enumerate(remaining)
            if size <= free_space
        ]
        return (
            min(bin_counts)
            if bin_counts
            else 1 + search(remaining, capacity) if remaining else 0
        )

    return search(tuple(sorted(sizes)), 0)


def test_bin_completion_is_optimal_and_can_beat_best_fit():
    rng, num_improved = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([10, 25, 100])
        sizes = [
            rng.randint(
                max(1, capacity // 8), rng.choice([capacity // 2] * 5 + [capacity])
            )
            for _ in range(10)
        ]
        bins = pack_by_bin_completion(sizes, capacity, steps=10**6)
        assert (
            sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
            and max(map(sum, bins)) <= capacity
        )
        assert (
            bin_count_lower_bound(sizes, capacity)
            <= len(bins)
            == min_bin_count(sizes, capacity)
        ), sizes
        num_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert num_improved >= 5


def test_falls_back_to_best_fit_when_step_budget_is_exhausted():
    sizes = [40, 30, 30] * 2000
    assert [
        len(pack_by_bin_completion(sizes, 100, steps)) for steps in (0, 100, 10_000)
    ] == [2334, 2334, 2000]


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True
    for row in rows:
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        split_points = list(range(len(ids) % capacity or capacity, len(ids), capacity))
        for piece_index, (start, piece) in enumerate(
            zip([0, *split_points], np.split(ids, split_points))
        ):
            yield row["doc_id"], piece_index, start, len(piece), piece.tobytes()


def sequence_lengths(pieces):
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_tuples(pieces, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


def test_packs_each_token_exactly_once_across_groups(spark):
    rows = [
        *make_edge_case_rows(),
        *[{"doc_id": 7, "text": "the same again"}] * 300,
        {"doc_id": 99, "text": " a" * 127},
    ]
    docs = documents(spark, rows, clashing=True)
    pieces = pack_documents(
        docs, get_vocabulary_path("byte_bpe_50k.json"), capacity=64, group_pieces=1000
    )
    assert Counter(collect_tuples(pieces, *pieces.columns[:5])) == Counter(
        expected_pieces(rows, 64)
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 64 and len(lengths) <= sum(lengths) / 64 + 8


def test_each_task_packs_at_most_one_group_with_few_shuffle_partitions(spark):
    docs = documents(spark, make_document_rows(["a few words"] * 1000))
    pieces = pack_documents(
        docs, get_vocabulary_path("byte_bpe_50k.json"), group_pieces=50
    )
    pieces_per_task = [
        count
        for _, count in collect_tuples(
            pieces.groupBy(spark_partition_id().alias("task")).count()
        )
    ]
    assert sum(pieces_per_task) == 1000 and max(pieces_per_task) <= 50


def test_packed_sequence_count_is_near_optimal(spark):
    pieces = plans.packed_sequences(spark, data_dir("sf0.001"))
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(read_fixture_rows(), 2048)
    ]
    assert_rows_equal(pieces.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(pieces)
    assert (
        max(lengths) == 2048
        and len(lengths)
        <= bin_count_lower_bound([piece[3] for piece in expected], 2048) + 1
    )


def test_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert (
        collect_tuples(
            pack_documents(
                documents(spark, []), get_vocabulary_path("byte_bpe_50k.json")
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        pack_documents(documents(spark, []), get_vocabulary_path("word_bpe_49k.json"))
