r"""Vectorized pre-tokenization for byte-level BPE.

Boundaries are computed from character classes rather than match by match, and reproduce the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from skyledger.llm.arrays import (
    from_byte_buffers,
    dictionary_encode,
    to_byte_buffers,
    iter_text_slices,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CHAR_CLASS_PATTERN = r"(\p{L})|(\p{N})|(\s)|"
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def get_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def _classify_code_points(code_points: list[int]) -> np.ndarray:
    classify = regex.compile(_CHAR_CLASS_PATTERN).match
    return np.array(
        [classify(chr(code_point)).lastindex or _OTHER for code_point in code_points],
        np.uint8,
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each UTF-8 byte with the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(list(range(256))).tobytes()),
        np.uint8,
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct_code_points = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(distinct_code_points.max(initial=0) + 1, np.uint8)
    class_lookup[distinct_code_points] = _classify_code_points(
        distinct_code_points.tolist()
    )
    classes[non_ascii] = np.repeat(
        class_lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of ``texts`` as bytes, in order, and the pre-token count per text."""
    data, offsets = to_byte_buffers(texts)
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_token_boundary = is_text_boundary.copy()
    is_token_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is an ASCII space, attach it to the word.
    is_space = classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    )
    is_token_boundary[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
        last_spaces[is_continuation] -= 1
    is_token_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_token_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + step]]
            matches = matches[data[matches + step] == letter]
        is_token_boundary[matches + 1] = False
        is_token_boundary[matches + 1 + len(suffix)] = True

    starts = np.flatnonzero(is_token_boundary)
    return from_byte_buffers(data, starts), np.diff(np.searchsorted(starts, offsets))


def distinct_pretokens(
    texts: pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct pre-tokens, the dictionary index of each occurrence, and the pre-token count per text."""
    pretokens, counts = zip(*map(split, iter_text_slices(texts)))
    return *dictionary_encode(list(pretokens)), np.concatenate(counts)


def concat_token_ids(
    ids_by_word: pa.ListArray, codes: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Look up the token IDs for ``codes`` and concatenate them into one list per pair of consecutive ``offsets``."""
    ids_by_position = ids_by_word.take(codes[offsets[0] : offsets[-1]])
    return pa.ListArray.from_arrays(
        ids_by_position.offsets.take(offsets - offsets[0]), ids_by_position.values
    )
