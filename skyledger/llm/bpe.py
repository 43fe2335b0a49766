"""Byte-level BPE tokenization using a global shuffle of distinct words.

1. Each block of documents is split into pre-tokens. Its distinct words are hash-partitioned into shards, and
   its layout records which word occurs at each position.
2. Each shard encodes each of its distinct words once for the whole corpus, and joins the token ids back to the
   blocks that contain the word.
3. Each block reassembles its documents by position.

Decoding joins the token ids to a lookup table of token bytes.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from skyledger.llm.arrays import (
    SLICE_BYTES,
    from_byte_buffers,
    dictionary_encode,
    hash_strings,
    lengths_to_offsets,
    to_byte_buffers,
    run_starts,
    iter_text_slices,
    split_by_weight,
)
from skyledger.llm.columns import compute_shard_count, whole_text
from skyledger.llm.parcels import (
    Inbox,
    Message,
    MessageBatch,
    map_blocks,
    gather,
    pack_arrays,
    relay,
)
from skyledger.llm.pretokens import distinct_pretokens, concat_token_ids

Ranks = dict[bytes, int]

# Cap the vocabulary size because it is broadcast.
_MAX_VOCABULARY_BYTES = 64 << 20


def read_ranks(path: str | Path) -> Ranks:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its id."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def _broadcast_ranks(df: DataFrame, ranks: Ranks) -> Broadcast[Ranks]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for every byte")
    if sum(len(token) + 8 for token in ranks) > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"the vocabulary is larger than {_MAX_VOCABULARY_BYTES} bytes")
    return df.sparkSession.sparkContext.broadcast(ranks)


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a word by merging adjacent pairs, lowest rank first and then leftmost, until no pair forms a token.

    Merge candidates are kept in a heap, so encoding takes O(n log n) time in the word length.
    """
    get_rank, size = ranks.get, len(word)
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _send_words(address: int, block: pa.Table, shards: int) -> Iterator[Message]:
    words, codes, counts = distinct_pretokens(block["text"])
    # Sort by descending frequency so that most codes in the layout are small integers.
    frequency_order = np.argsort(
        -np.bincount(codes, minlength=len(words)), kind="stable"
    )
    words = words.take(frequency_order)
    codes = np.argsort(frequency_order).astype(np.int32)[codes]
    shard_ids = (hash_strings(words) % np.uint64(shards)).astype(np.int32)
    doc_ids = block["doc_id"]
    layout = pack_arrays(
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(),
        counts,
        codes,
        shard_ids,
    )
    yield Message("layout", address, address, layout)

    shard_order = np.argsort(shard_ids, kind="stable")
    for indices in np.split(shard_order, run_starts(shard_ids[shard_order]))[1:]:
        data, offsets = to_byte_buffers(words.take(indices))
        yield Message(
            "words",
            address,
            int(shard_ids[indices[0]]),
            pack_arrays(data, np.diff(offsets).astype(np.int32)),
        )


def _encode_words(
    shard: int, inbox: Inbox, ranks: Broadcast[Ranks]
) -> Iterator[Message]:
    yield from inbox["layout"]
    if not inbox["words"]:
        return
    requests = [
        from_byte_buffers(data, lengths_to_offsets(sizes))
        for data, sizes in map(Message.arrays, inbox["words"])
    ]
    distinct_words, codes = dictionary_encode(requests)
    encode = partial(encode_word, ranks=ranks.value)
    ids = pa.concat_arrays(
        pa.array(map(encode, chunk.to_pylist()), pa.list_(pa.int32()))
        for chunk in iter_text_slices(distinct_words)
    )
    for message, request_codes in zip(
        inbox["words"], np.split(codes, np.cumsum([len(words) for words in requests]))
    ):
        response = ids.take(request_codes)
        yield Message(
            "ids",
            shard,
            message.sender,
            pack_arrays(
                response.value_lengths().to_numpy(), response.values.to_numpy()
            ),
        )


def _reassemble_documents(address: int, inbox: Inbox) -> Iterator[pa.RecordBatch]:
    doc_ids, null_mask, counts, codes, shard_ids = inbox["layout"][0].arrays()
    lengths, ids = MessageBatch(inbox["ids"], np.int32, np.int32).arrays
    ids_in_shard_order = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids)
    ids_by_word = ids_in_shard_order.take(
        np.argsort(np.argsort(shard_ids, kind="stable"))
    )
    offsets = lengths_to_offsets(counts)
    doc_ids = pa.array(doc_ids, mask=null_mask)
    for span in split_by_weight(counts + 1, SLICE_BYTES // 4):
        ids_by_doc = concat_token_ids(
            ids_by_word, codes, offsets[span.start : span.stop + 1]
        )
        yield pa.record_batch({"doc_id": doc_ids[span], "ids": ids_by_doc})


def encode(docs: DataFrame, ranks: Ranks, *, block_bytes: int = 32 << 20) -> DataFrame:
    """Tokenize each document, returning its ``doc_id`` and token ``ids``. Null or empty text yields no tokens.

    Special token strings are encoded as ordinary text. A task holds about ``block_bytes`` of text at a time.
    """
    docs = docs.select(col("doc_id").cast("bigint"), whole_text().alias("text"))
    shards = max(
        compute_shard_count(docs, block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    words = map_blocks(docs, block_bytes, partial(_send_words, shards=shards))
    ids = relay(
        partial(_encode_words, ranks=_broadcast_ranks(docs, ranks)),
        words,
        shards=shards,
    )
    return gather(
        _reassemble_documents, "doc_id bigint, ids array<int>", ids, shards=shards
    )


def with_decoded(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which is null if ``ids`` is null or has a null or unknown id.

    The token lookup table is broadcast and joined within each array, preserving token order without a shuffle.
    """
    broadcast_ranks = _broadcast_ranks(encoded_df, ranks)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocab = pa.record_batch(
            {
                "id": pa.array(broadcast_ranks.value.values(), pa.int32()),
                "bytes": list(broadcast_ranks.value),
            }
        )

        def decode_slice(ids: pa.ListArray) -> pa.Array:
            token_bytes = vocab["bytes"].take(pc.index_in(ids.flatten(), vocab["id"]))
            offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            return pc.binary_join(
                pa.ListArray.from_arrays(offsets, token_bytes, mask=ids.is_null()), b""
            )

        for ids in batches:
            weights = ids.value_lengths().fill_null(0).to_numpy() + 1
            yield pa.concat_arrays(
                decode_slice(ids[span])
                for span in split_by_weight(weights, SLICE_BYTES)
            )

    return encoded_df.withColumn("decoded", decode(col("ids").cast("array<int>")))
