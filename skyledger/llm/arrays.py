"""Numpy and Arrow helpers for the work inside a task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text is worked on in slices of about this many bytes, which bounds the temporary arrays.
SLICE_BYTES = 1 << 20
_ROW_OVERHEAD = 16


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of each integer (SplitMix64)."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which runs of equal values begin."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])
    )


def sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of ``values`` for each index below ``size``, in the values' own type."""
    sums = np.zeros(size, values.dtype)
    np.add.at(sums, index, values)
    return sums


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that weigh about ``limit``; one goes over by at most its last element."""
    starts = run_starts(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(weights)]))


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Whole texts, about ``SLICE_BYTES`` of them at a time."""
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        yield from (
            chunk[span]
            for span in split_by_weight(_estimate_row_bytes(chunk), SLICE_BYTES)
        )


def release_memory() -> None:
    """Hand freed memory back to the system. Allocators hoard it, and a worker outlives its task beside idle others."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Regroup a task's rows into blocks with about ``block_bytes`` of ``text``."""
    held, size = [], 0
    for batch in batches:
        weights = _estimate_row_bytes(batch["text"])
        for span in split_by_weight(weights, min(block_bytes, SLICE_BYTES)):
            held.append(batch[span])
            size += weights[span].sum()
            if size >= block_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
                release_memory()
    if held:
        yield pa.Table.from_batches(held)
        release_memory()


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts end to end, and the offsets that part them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``raw_bytes``, without copying ``data``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode(chunks: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """The distinct values of some arrays, and for each value in turn its index among them."""
    encoded = pa.chunked_array(chunks).dictionary_encode().chunks
    if not encoded:
        return chunks[0], np.zeros(0, np.int32)
    return encoded[-1].dictionary, np.concatenate(
        [chunk.indices.to_numpy() for chunk in encoded]
    )


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    strings = (
        value
        for part in iter_text_slices(values.cast(pa.binary()))
        for value in part.to_numpy(zero_copy_only=False)
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(values))


def tokenize_lowercase(
    texts: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts at ASCII white space, with A to Z in lower case.

    Returns the hashes of the distinct words, each word's index among those, and each text's number of words.
    """
    words, lengths = [], []
    for part in iter_text_slices(texts):
        split = pc.ascii_split_whitespace(pc.ascii_lower(part))
        real = pc.binary_length(split.values).to_numpy() > 0
        words.append(split.values.filter(real))
        lengths.append(np.diff(lengths_to_offsets(real)[split.offsets.to_numpy()]))
    distinct, codes = dictionary_encode(words)
    return hash_strings(distinct), codes, np.concatenate(lengths)
