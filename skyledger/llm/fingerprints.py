"""Lempel-Ziv fingerprints (Raff and Nicholas, 2017) for estimating text similarity.

A text is parsed into the phrases of an LZ78 dictionary. Its fingerprint is a bottom-k sketch of that phrase set,
and two fingerprints estimate the Jaccard similarity of their sets. No word tokenization is needed, so this works
for any writing system.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.arrays import SLICE_BYTES, iter_text_slices, split_by_weight
from skyledger.llm.columns import whole_text, with_struct_fields

SIGNATURE_SIZE = 128

# Big-endian, so that sorting hashes as bytes or hex strings matches their numeric order.
_HASH_DTYPE = np.dtype(">u4")


def parse_lz78(text: str, initial_phrases: Iterable[str] = ()) -> list[str]:
    """Parse ``text`` into LZ78 phrases, each the shortest prefix of the remaining text not yet in the dictionary."""
    dictionary = set(initial_phrases)
    new_phrases = []
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            new_phrases.append(phrase)
            phrase = ""
    return new_phrases


def _hash_phrases(phrases: list[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, phrases)), np.uint32, len(phrases)
    )


def _bottom_k_signature(hashes: np.ndarray, size: int) -> bytes:
    hashes = np.sort(hashes)
    return (
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])[:size]
        .astype(_HASH_DTYPE)
        .tobytes()
    )


def _compute_signatures(
    text: str, other_texts: Iterable[str], size: int
) -> dict[str, bytes]:
    """Compute signatures for ``text`` and ``other_texts``, reusing the parse of ``text`` for common prefixes."""
    phrases = parse_lz78(text)
    hashes = _hash_phrases(phrases)
    ends = list(accumulate(map(len, phrases), initial=0))
    signatures = {text: _bottom_k_signature(hashes, size)}
    for other in other_texts:
        shared_count = (
            bisect_left(ends, True, key=lambda end: not other.startswith(text[:end]))
            - 1
        )
        suffix_phrases = parse_lz78(other[ends[shared_count] :], phrases[:shared_count])
        signatures[other] = _bottom_k_signature(
            np.append(hashes[:shared_count], _hash_phrases(suffix_phrases)), size
        )
    return signatures


def fingerprint(text: Column | str = "text", size: int = SIGNATURE_SIZE) -> Column:
    """Return the ``size`` smallest 32-bit hashes of a text's phrases, in ascending order, as bytes.

    Equal texts have equal fingerprints. Null or empty text has an empty fingerprint.
    """

    @arrow_udf("binary")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        phrase_lists = (
            parse_lz78(value)
            for chunk in iter_text_slices(texts)
            for value in chunk.tolist()
        )
        return pa.array(
            (
                _bottom_k_signature(_hash_phrases(phrases), size)
                for phrases in phrase_lists
            ),
            pa.binary(),
        )

    return compute_fingerprints(whole_text(text))


def _estimate_jaccard(
    left: bytes | None, right: bytes | None, size: int
) -> float | None:
    if left is None or right is None:
        return None
    merged = np.sort(np.frombuffer(left + right, _HASH_DTYPE).astype(np.uint32))
    duplicates = np.flatnonzero(merged[1:] == merged[:-1])
    sample_size = min(size, len(merged) - len(duplicates))
    # A hash's position minus the number of preceding duplicates is its rank in the union.
    return (
        np.count_nonzero(duplicates - np.arange(len(duplicates)) < sample_size)
        / sample_size
        if sample_size
        else 1.0
    )


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Estimate the Jaccard similarity, from 0 to 1, of two fingerprinted texts.

    The estimate is the fraction of the union's ``size`` smallest hashes that appear in both fingerprints. It is
    exact if the texts have at most ``size`` phrases combined, 1 for two empty texts, and null if either
    fingerprint is null.
    """

    @arrow_udf("double")
    def estimate_similarities(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            (
                _estimate_jaccard(a, b, size)
                for a, b in zip(left_batch.tolist(), right_batch.tolist())
            ),
            pa.float64(),
        )

    return estimate_similarities(left, right)


def with_fingerprint(docs: DataFrame, size: int = SIGNATURE_SIZE) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text``, without a shuffle."""
    return docs.withColumn("fingerprint", fingerprint("text", size))


def with_similarity(
    docs: DataFrame, *other_columns: str, size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``other_columns``, such as its revisions.

    Adds ``fingerprint``, plus ``<name>_fingerprint`` and the similarity ``near_<name>`` for each other column.
    The results match ``fingerprint`` and ``fingerprint_similarity``, but text repeated in nearby rows is parsed
    only once, as is the prefix that a revision shares with ``text``.
    """
    fields = [
        ("fingerprint", pa.binary()),
        *((f"{name}_fingerprint", pa.binary()) for name in other_columns),
    ]
    result_type = pa.struct(
        [*fields, *((f"near_{name}", pa.float64()) for name in other_columns)]
    )

    def compare_rows(rows: list[tuple[str, ...]]) -> Iterator[tuple]:
        base_texts, signatures = {text for text, *_ in rows}, {}
        for text, *others in rows:
            uncached_texts = {
                other
                for other in others
                if other not in base_texts and other not in signatures
            }
            if uncached_texts or text not in signatures:
                signatures |= _compute_signatures(text, uncached_texts, size)
        for row in rows:
            base_signature, *others = (signatures[text] for text in row)
            yield base_signature, *others, *(
                _estimate_jaccard(base_signature, other, size) for other in others
            )

    @arrow_udf(from_arrow_type(result_type))
    def compare_batch(*columns: pa.Array) -> pa.Array:
        spans = split_by_weight(
            sum(pc.binary_length(column).to_numpy() for column in columns),
            len(columns) * SLICE_BYTES,
        )
        chunks = (
            list(zip(*(column[span].tolist() for column in columns))) for span in spans
        )
        return pa.concat_arrays(
            pa.array(list(compare_rows(chunk)), result_type) for chunk in chunks
        )

    return with_struct_fields(
        docs, compare_batch(*map(whole_text, ("text", *other_columns)))
    )
