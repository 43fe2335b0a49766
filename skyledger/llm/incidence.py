"""Build a compressed document-by-shingle incidence matrix that preserves all pairwise overlaps.

A shingle found in only one document contributes to no overlap, so it counts only towards that document's size.
Shingles found in exactly the same documents, such as those of a copied passage, are merged into one weighted
column. The overlap of two documents is then the total weight of the columns they share.

Texts are read once. Each block sends each of its distinct shingles to a shard, with a reference to its *posting
list*: the block's rows that contain it. The shard assigns each shingle to a column and returns weights
aggregated by posting list and column.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from skyledger.llm.arrays import (
    from_byte_buffers,
    tokenize_lowercase,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    sum_by,
)
from skyledger.llm.columns import compute_shard_count, whole_text
from skyledger.llm.parcels import (
    Inbox,
    Message,
    MessageBatch,
    scatter,
    map_blocks,
    gather,
    pack_arrays,
    relay,
)

_SCHEMA = (
    "doc_id bigint, version bigint, row bigint, digest binary, size bigint, "
    "columns array<bigint>, weights array<int>, prefix int, anchor bigint"
)


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every shingle. A non-empty text shorter than ``width`` words is one shingle."""
    hashes, codes, lengths = tokenize_lowercase(texts)
    padded_lengths = np.where(lengths > 0, np.maximum(lengths, width), 0)
    word_hashes = np.insert(
        hashes[codes], np.repeat(np.cumsum(lengths), padded_lengths - lengths), 0
    )
    window_hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
    for offset, multiplier in enumerate(splitmix64(np.arange(width)) | np.uint64(1)):
        window_hashes += word_hashes[offset : offset + len(window_hashes)] * multiplier
    counts = np.maximum(padded_lengths - width + 1, 0)
    return window_hashes[
        concat_ranges(lengths_to_offsets(padded_lengths)[:-1], counts)
    ], np.repeat(np.arange(len(counts), dtype=np.int32), counts)


def _build_inverted_index(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct shingles, their document frequencies and their concatenated posting lists."""
    shingles, rows = _hash_shingles(texts, width)
    order = np.argsort(shingles)
    shingles, rows = shingles[order], rows[order]
    starts = run_starts(shingles)
    postings = np.repeat(
        np.arange(len(starts)) << 32, np.diff(starts, append=len(rows))
    )
    postings |= rows
    postings.sort()
    postings = postings[run_starts(postings)]
    return (
        shingles[starts],
        np.bincount(postings >> 32).astype(np.int32),
        postings.astype(np.int32),
    )


def _send_shingles(
    address: int, block: pa.Table, width: int, shards: int
) -> Iterator[Message]:
    shingles, counts, rows = _build_inverted_index(block["text"], width)
    starts = lengths_to_offsets(counts)[:-1]
    sizes = np.bincount(rows, minlength=len(block))
    digests = np.stack(
        [
            sum_by(rows, np.repeat(splitmix64(shingles, seed), counts), len(block))
            for seed in (1, 2)
        ],
        axis=1,
    )

    # A posting list is identified by its first row and, if it has several rows, the 1-based id of that group of rows.
    multi_row_indices = np.flatnonzero(counts > 1)
    posting_hashes = np.add.reduceat(splitmix64(np.arange(len(block)))[rows], starts)[
        multi_row_indices
    ]
    _, unique_indices, inverse_indices = np.unique(
        posting_hashes, return_index=True, return_inverse=True
    )
    group_ids = np.zeros(len(shingles), np.int32)
    group_ids[multi_row_indices] = inverse_indices + 1
    group_sizes = counts[multi_row_indices[unique_indices]]
    group_rows = rows[
        concat_ranges(starts[multi_row_indices[unique_indices]], group_sizes)
    ]

    doc_metadata = (
        block["doc_id"].fill_null(0).to_numpy(),
        block["doc_id"].is_null().to_numpy(),
        block["version"].to_numpy(),
    )
    yield Message(
        "rows",
        address,
        address,
        pack_arrays(*doc_metadata, digests.ravel(), sizes, group_sizes, group_rows),
    )
    shard_ids = (shingles >> 32) * np.uint64(shards) >> 32
    yield from scatter(
        "shingles", address, shard_ids, shingles, counts, rows[starts], group_ids
    )


def _sum_weights_by_key(
    keys: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total weight for each distinct key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return order[starts], np.add.reduceat(weights[order], starts, dtype=np.int32)


def _find_columns(shard: int, inbox: Inbox) -> Iterator[Message]:
    yield from inbox["rows"]
    if not inbox["shingles"]:
        return
    batch = MessageBatch(inbox["shingles"])
    order = np.argsort(batch.arrays[0])
    starts = run_starts(batch.arrays[0][order])
    doc_freqs, block_counts = np.add.reduceat(batch.arrays[1][order], starts), np.diff(
        starts, append=len(order)
    )
    is_shared = doc_freqs > 1
    order, doc_freqs, block_counts = (
        order[np.repeat(is_shared, block_counts)],
        doc_freqs[is_shared],
        block_counts[is_shared],
    )

    addresses = batch.senders[order]
    first_rows = batch.arrays[2][order]
    group_ids = batch.arrays[3][order]
    posting_hashes = splitmix64(
        splitmix64(addresses + first_rows) + group_ids.astype(np.uint64)
    )
    starts = lengths_to_offsets(block_counts)[:-1]
    column_ids, min_row_ids = np.add.reduceat(
        posting_hashes, starts
    ), np.minimum.reduceat(addresses + first_rows, starts)
    column_ids, doc_freqs, min_row_ids = (
        np.repeat(values, block_counts)
        for values in (column_ids, doc_freqs, min_row_ids)
    )

    entries, weights = _sum_weights_by_key(
        posting_hashes + splitmix64(column_ids), np.ones(len(posting_hashes), np.int32)
    )
    block_order = np.lexsort((column_ids[entries], addresses[entries]))
    entries = entries[block_order]
    payload = (
        values[entries]
        for values in (
            first_rows,
            group_ids,
            column_ids.view(np.int64),
            doc_freqs,
            min_row_ids,
        )
    )
    yield from scatter(
        "columns", shard, addresses[entries], weights[block_order], *payload
    )


def _build_rows(
    address: int, inbox: Inbox, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    doc_ids, null_mask, versions, digests, sizes, group_sizes, group_rows = inbox[
        "rows"
    ][0].arrays()
    weights, first_rows, group_ids, column_ids, doc_freqs, min_row_ids = MessageBatch(
        inbox["columns"], *[np.int64] * 6
    ).arrays

    posting_ids = np.where(group_ids > 0, len(sizes) + group_ids - 1, first_rows)
    entries, weights = _sum_weights_by_key(
        splitmix64(posting_ids) + splitmix64(column_ids, 1), weights
    )
    posting_rows = np.concatenate([np.arange(len(sizes)), group_rows])
    posting_sizes = np.concatenate([np.ones(len(sizes), np.int64), group_sizes])
    rows_per_entry = posting_sizes[posting_ids[entries]]
    rows = posting_rows[
        concat_ranges(
            lengths_to_offsets(posting_sizes)[posting_ids[entries]], rows_per_entry
        )
    ]
    entries = np.repeat(entries, rows_per_entry)
    weights = np.repeat(weights, rows_per_entry)

    # A match requires an overlap of at least the threshold times the row's own size.
    slack = (
        sum_by(rows, weights, len(sizes))
        + sizes * -threshold.numerator // threshold.denominator
    )
    candidates = np.flatnonzero(slack[rows] >= 0)
    order = candidates[
        np.lexsort(
            (
                column_ids[entries[candidates]],
                doc_freqs[entries[candidates]],
                rows[candidates],
            )
        )
    ]
    rows = rows[order]
    entries = entries[order]
    weights = weights[order]
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(sizes)))
    cumulative_weights = lengths_to_offsets(weights)
    in_prefix = (
        cumulative_weights[:-1] - cumulative_weights[offsets[rows]] <= slack[rows]
    )
    anchors = address + np.arange(len(sizes))
    np.minimum.at(anchors, rows[in_prefix], min_row_ids[entries[in_prefix]])

    yield pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, mask=null_mask),
            "version": versions,
            "row": address + np.arange(len(sizes)),
            "digest": from_byte_buffers(digests, 16 * np.arange(len(sizes) + 1)),
            "size": sizes,
            "columns": pa.ListArray.from_arrays(offsets, column_ids[entries]),
            "weights": pa.ListArray.from_arrays(offsets, weights),
            "prefix": np.bincount(rows[in_prefix], minlength=len(sizes)).astype(
                np.int32
            ),
            "anchor": anchors,
        }
    )


def build_shingle_matrix(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Build the incidence matrix, with one row per document. Shingles are compared by 64-bit hash.

    - ``doc_id``, ``version`` (the hash of the text) and a unique ``row`` id.
    - ``digest`` and ``size``: the 128-bit digest and the cardinality of the shingle set.
    - ``columns`` and their ``weights``, rarest first; empty if the row shares too little to reach ``threshold``.
    - ``prefix``: the prefix filter length. Two rows that reach ``threshold`` share a column in their prefixes.
    - ``anchor``: the smallest id of a row with any of the prefix columns. Similar rows tend to share an anchor.
    """
    docs = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("version"),
        whole_text().alias("text"),
    )
    shards = compute_shard_count(docs, block_bytes)
    shingles = map_blocks(
        docs, block_bytes, partial(_send_shingles, width=width, shards=shards)
    )
    columns = relay(_find_columns, shingles, shards=shards)
    return gather(
        partial(_build_rows, threshold=threshold), _SCHEMA, columns, shards=shards
    )
