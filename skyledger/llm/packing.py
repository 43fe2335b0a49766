"""Pack tokenized documents into fixed-length training sequences, splitting only documents that are too long.

Chunks are distributed round-robin into groups of bounded size, and each group is packed by bin completion in its
own task. Each group approximates the corpus's length distribution, so grouping adds only about one sequence per group.
"""

from __future__ import annotations

import codecs
import json
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from skyledger.llm.arrays import (
    SLICE_BYTES,
    from_byte_buffers,
    iter_blocks,
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    iter_text_slices,
    split_by_weight,
)
from skyledger.llm.bin_completion import pack_by_bin_completion
from skyledger.llm.columns import compute_corpus_size, with_row_id, whole_text
from skyledger.llm.pretokens import distinct_pretokens, concat_token_ids

_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_BLOCK_BYTES = 32 << 20
_MAX_TOKENIZER_BYTES = 64 << 20
_BASE_SEARCH_STEPS = 20_000


def _read_model(path: str | Path) -> dict:
    """Read the BPE constructor arguments from a tokenizer file. The model alone must determine the token ids."""
    if Path(path).stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to broadcast")
    tokenizer = Tokenizer.from_file(str(path))
    pre_tokenizer = tokenizer.pre_tokenizer
    model = json.loads(tokenizer.to_str())["model"]
    is_plain_byte_level = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    only_special = all(
        token.special for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        model.pop("type") != "BPE"
        or not is_plain_byte_level
        or not only_special
        or tokenizer.normalizer is not None
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return {name: value for name, value in model.items() if value} | {
        "merges": list(map(tuple, model["merges"]))
    }


def _byte_symbols() -> str:
    """Return the byte-to-Unicode table: printable bytes map to themselves, the rest to U+0100 onward."""
    alphabet = set(ByteLevel.alphabet())
    replacements = iter(sorted(symbol for symbol in alphabet if ord(symbol) > 255))
    return "".join(
        chr(byte) if chr(byte) in alphabet else next(replacements)
        for byte in range(256)
    )


def _encode_pretokens(model: BPE, pretokens: pa.Array) -> pa.ListArray:
    """Encode pre-tokens directly with the BPE model, avoiding threads and a second pre-tokenization pass."""
    symbols = _byte_symbols()
    ids = array("I")
    offsets = array("i", [0])
    for batch in iter_text_slices(pretokens):
        for pretoken in batch.to_numpy(zero_copy_only=False):
            ids.extend(
                [
                    token.id
                    for token in model.tokenize(
                        codecs.charmap_decode(pretoken, "strict", symbols)[0]
                    )
                ]
            )
            offsets.append(len(ids))
    return pa.ListArray.from_arrays(
        np.frombuffer(offsets, np.int32), np.frombuffer(ids, np.uint32)
    )


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: pa.ListArray, end_id: int, capacity: int
) -> pa.RecordBatch:
    tokens = np.insert(
        token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[1:], end_id
    ).astype("<u4", copy=False)
    doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64) + 1
    n_chunks = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    end = doc_lengths[doc_idx] - capacity * (n_chunks[doc_idx] - 1 - chunk_idx)
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": from_byte_buffers(
                tokens, tokens.itemsize * lengths_to_offsets(length)
            ),
        }
    )


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch],
    definition: Broadcast[dict],
    end_id: int,
    capacity: int,
    groups: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize, chunk, and assign chunks to groups round-robin. Each distinct pre-token is encoded once per block."""
    model = BPE(**definition.value, cache_capacity=0)
    for block in iter_blocks(batches, _BLOCK_BYTES):
        pretokens, codes, counts = distinct_pretokens(block["text"])
        ids_by_pretoken = _encode_pretokens(model, pretokens)
        offsets = lengths_to_offsets(counts)
        doc_ids = block["doc_id"].combine_chunks()
        next_group = int(splitmix64(block["row"][:1].to_numpy())[0]) % groups
        for span in split_by_weight(counts + 1, SLICE_BYTES // 4):
            token_ids = concat_token_ids(
                ids_by_pretoken, codes, offsets[span.start : span.stop + 1]
            )
            chunks = _split_into_chunks(doc_ids[span], token_ids, end_id, capacity)
            yield chunks.append_column(
                "group",
                pa.array((next_group + np.arange(len(chunks))) % groups, pa.int32()),
            )
            next_group += len(chunks)


def _pack_group(
    chunks: pa.Table, capacity: int, groups: int, steps_per_piece: int
) -> pa.Table:
    lengths = chunks["length"].to_numpy()
    bins = pack_by_bin_completion(
        lengths.tolist(), capacity, _BASE_SEARCH_STEPS + steps_per_piece * len(lengths)
    )
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    slots_per_bin = np.fromiter(map(len, bins), np.int64)
    bin_idx = np.repeat(np.arange(len(bins)), slots_per_bin)
    global_offsets = lengths_to_offsets(slot_lengths)[:-1]
    offsets_in_bin = (
        global_offsets - global_offsets[lengths_to_offsets(slots_per_bin)[bin_idx]]
    )

    # Assign equal-length chunks to slots deterministically, regardless of input order.
    sort_order = pc.sort_indices(
        chunks, [(name, "ascending") for name in ("length", "doc_id", "start", "ids")]
    )
    slot_idx = np.empty(len(slot_lengths), np.int64)
    slot_idx[sort_order.to_numpy()] = np.argsort(slot_lengths, kind="stable")
    sequence_id = bin_idx[slot_idx] * groups + chunks["group"][0].as_py()
    packed = chunks.drop_columns("group").append_column(
        "sequence_id", pa.array(sequence_id)
    )
    return packed.append_column("offset", pa.array(offsets_in_bin[slot_idx]))


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    group_pieces: int = 32_000,
    steps_per_piece: int = 2,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens, dropping no tokens.

    Each document is encoded with a byte-level tokenizer, treating special token strings as ordinary text, and
    terminated with ``end_id``; null or empty text yields only ``end_id``. Documents longer than ``capacity`` are
    split into full-length chunks, with any remainder as the first chunk.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` in the document,
    ``length``, ``ids`` (little-endian uint32), ``sequence_id``, and ``offset`` in the sequence (contiguous from 0).

    Each task packs up to roughly ``group_pieces`` chunks at a time. The search is budgeted ``steps_per_piece`` steps
    per chunk and returns the best packing found, which is never worse than best fit. Token ids are shuffled once.
    """
    docs = docs.select(col("doc_id").cast("bigint"), whole_text().alias("text"))
    definition = docs.sparkSession.sparkContext.broadcast(_read_model(tokenizer_file))
    n_docs, corpus_size = compute_corpus_size(docs)
    n_groups = 1 + (n_docs + corpus_size // capacity) // group_pieces

    tokenize = partial(
        _tokenize_and_chunk,
        definition=definition,
        end_id=end_id,
        capacity=capacity,
        groups=n_groups,
    )
    return (
        with_row_id(docs)
        .mapInArrow(tokenize, f"{_CHUNK_SCHEMA}, group int")
        .repartitionById(n_groups, "group")
        .groupBy("group")
        .applyInArrow(
            lambda chunks: _pack_group(chunks, capacity, n_groups, steps_per_piece),
            f"{_CHUNK_SCHEMA}, sequence_id bigint, offset bigint",
        )
    )
