"""Language identification with a byte-level bidirectional recurrent network.

A small network is trained on a bounded sample of labelled excerpts drawn by Spark. Executors then
classify every byte of each text and pool the predictions per document, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    greatest,
    lit,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)

from skyledger.llm import gru
from skyledger.llm.arrays import concat_ranges, to_byte_buffers, iter_text_slices
from skyledger.llm.columns import whole_text, with_struct_fields

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_MAX_LANGUAGES = 1000
_EXCERPT_CHARS = 512
_TRAINING_WINDOW = 48
_TRAINING_BATCH = 64
_LEARNING_RATE = 0.03
_WINDOW, _BATCH = 128, 256


class LanguageModel(NamedTuple):
    """A trained network and its languages, ordered by label index."""

    languages: tuple[str, ...]
    network: gru.Network


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    indices = starts + np.arange(length)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(gru.PAD))


def _stratified_sample(docs: DataFrame, sample_rows: int, seed: int) -> pa.Table:
    """Sample up to ``sample_rows`` excerpts by row hash, approximately balanced across languages."""
    labelled = docs.select("doc_id", "lang", whole_text().alias("text")).filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    hashed = labelled.withColumn(
        "draw", F.abs(xxhash64("doc_id", "text", lit(seed)) / 2.0**63)
    )
    stats = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw"), F.min("draw"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(stats) > min(_MAX_LANGUAGES, sample_rows):
        raise ValueError(
            f"lang has more than {min(_MAX_LANGUAGES, sample_rows)} values"
        )

    # Approximate each row's rank by ``draw`` within its language. The first row of each language has rank 0.
    rank = lit(None).cast("double")
    if stats:
        stats_map = create_map(
            *(
                lit(item)
                for lang, n, min_draw in stats
                for item in (lang, [float(n), min_draw])
            )
        )
        rank = (col("draw") - stats_map[col("lang")][1]) * stats_map[col("lang")][0]
    start = 1 + pmod(
        xxhash64("draw"), greatest(F.length("text") - _EXCERPT_CHARS + 1, lit(1))
    )
    excerpts = hashed.select(
        "lang",
        rank.alias("turn"),
        substring("text", start, _EXCERPT_CHARS).alias("text"),
    )
    sampled = excerpts.filter(col("turn") * len(stats) <= sample_rows).distinct()
    return sampled.orderBy("turn", "lang", "text").limit(sample_rows).toArrow()


def _training_batches(
    texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield class-balanced batches of random windows. About a quarter are truncated to simulate very short texts."""
    data, offsets = to_byte_buffers(texts)
    sampling_probs = 1 / np.bincount(labels)[labels]
    sampling_probs /= sampling_probs.sum()
    while True:
        indices = rng.choice(len(labels), _TRAINING_BATCH, p=sampling_probs)
        text_starts = offsets[indices]
        text_ends = offsets[indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_starts, text_ends - _TRAINING_WINDOW) + 1
        )
        ends = np.minimum(
            text_ends, starts + rng.integers(3, 4 * _TRAINING_WINDOW, _TRAINING_BATCH)
        )
        yield _extract_windows(data, starts, ends, _TRAINING_WINDOW), labels[indices]


def fit_language_classifier(
    docs: DataFrame,
    *,
    sample_rows: int = 20_000,
    units: int = 16,
    steps: int = 400,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text``, using labelled rows that contain at least one letter.

    Training uses at most ``sample_rows`` excerpts of up to 512 characters, regardless of corpus size. The sample
    is deduplicated and independent of partitioning. If no rows qualify, the model has no languages.
    """
    sample = _stratified_sample(docs, sample_rows, seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = gru.init_network(len(languages), units, rng)
    if len(languages) > 1:
        gru.train(
            network,
            _training_batches(sample["text"].combine_chunks(), labels, rng),
            steps,
            _LEARNING_RATE,
        )
    return LanguageModel(tuple(languages), network)


def _mean_pool_probs(network: gru.Network, texts: pa.Array) -> np.ndarray:
    """Return each text's language probabilities, averaged over its bytes."""
    data, offsets = to_byte_buffers(texts)
    lengths = np.diff(offsets)
    window_counts = -(-lengths // _WINDOW)
    text_idx = np.repeat(np.arange(len(texts)), window_counts)
    starts = offsets[text_idx] + _WINDOW * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    prob_sums = np.zeros((len(texts), len(network.bias)))
    for batch_start in range(0, len(text_idx), _BATCH):
        batch = slice(batch_start, batch_start + _BATCH)
        windows = _extract_windows(
            data, starts[batch], offsets[text_idx[batch] + 1], _WINDOW
        )
        np.add.at(
            prob_sums,
            text_idx[batch],
            gru.predict_position_probs(network, windows).sum(axis=0).T,
        )
    return prob_sums / np.maximum(lengths, 1)[:, None]


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of ``text`` as ``lang_pred`` and its probability as ``score``.

    Text is split into consecutive 128-byte windows, so one long text parallelises as well as many short ones.
    Probabilities are averaged over all bytes, and ties go to the language that sorts first. The result is
    ``und`` with a score of 0 if the text is null or has no letters, or if the model has no languages.
    """

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.concatenate(
            [
                _mean_pool_probs(model.network, chunk)
                for chunk in iter_text_slices(texts)
            ]
        )
        scores = probs.max(axis=1).clip(0, 1)
        labels = pa.array([*model.languages, UNDETERMINED])
        predictions = labels.take(
            np.where(scores > 0, probs.argmax(axis=1), len(model.languages))
        )
        return pa.StructArray.from_arrays(
            [predictions, pa.array(scores)], ["lang_pred", "score"]
        )

    if not model.languages:
        return with_struct_fields(
            docs, struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        )
    return with_struct_fields(
        docs, predict(whole_text(when(col("text").rlike(_LETTER), col("text"))))
    )
