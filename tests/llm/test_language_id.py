"""Test GRU gradients and language identification."""

import zlib
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import gru, language_id, plans
from tests.llm.corpora import (
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    generate_text,
    make_document_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_tuples


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.init_network(3, 4, rng, np.float64)
    windows = rng.integers(0, 4, (7, 5))
    labels = rng.integers(0, 3, 5)
    windows[4:, 0] = gru.PAD
    for weights, gradient in zip(
        network, gru.loss_and_gradient(network, windows, labels)[1]
    ):
        direction = rng.normal(size=weights.shape) * 1e-6
        losses = []
        for step in (direction, -2 * direction, direction):
            weights += step
            losses.append(gru.loss_and_gradient(network, windows, labels)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * direction).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    network = gru.init_network(2, 4, np.random.default_rng(2))
    unpadded = gru.predict_position_probs(
        network, np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]])
    )
    assert len(set(unpadded[1, 0])) == 3
    padded = gru.predict_position_probs(
        network, np.array([[1], [2], [3], [gru.PAD], [gru.PAD]])
    )
    np.testing.assert_allclose(
        padded[:, :, 0], [*unpadded[:, :, 0], [0, 0], [0, 0]], atol=1e-6
    )


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    rows = read_fixture_rows("sf0.01")
    held_out = {
        row["doc_id"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    masked_rows = [
        {**row, "lang": "hidden"} if row["doc_id"] in held_out else row for row in rows
    ]
    predicted = collect_tuples(
        plans.predicted_languages(spark, write_corpus(tmp_path, masked_rows)).filter(
            "held_out"
        )
    )

    true_labels = {row["doc_id"]: row["lang"] for row in rows}
    assert {row[0] for row in predicted} == held_out
    assert (
        np.mean(
            [
                true_labels[doc_id] == lang and 0.5 <= score <= 1
                for doc_id, _, lang, score in predicted
            ]
        )
        > 0.97
    )


def test_classifier_handles_edge_cases_and_uses_full_text(spark):
    greek = "το και του της καλημέρα κόσμε "
    rows = [*make_edge_case_rows(), {"doc_id": 50, "text": greek * 9, "lang": "el"}]
    model = language_id.fit_language_classifier(
        documents(spark, rows, clashing=True), steps=40
    )
    assert model.languages == ("el", "en")
    assert (
        language_id.with_language(documents(spark, rows, clashing=True), model)
        .filter("score > 0")
        .count()
        == 13
    )

    texts = [
        None,
        "",
        "12 !?",
        generate_text(1, 300) + greek * 2000,
        greek * 50 + generate_text(1, 5000),
    ]
    predicted = language_id.with_language(
        documents(spark, make_document_rows(texts)), model
    )
    assert [
        lang for _, lang in sorted(collect_tuples(predicted, "doc_id", "lang_pred"))
    ] == ["und", "und", "und", "el", "en"]


def test_stratified_sample_is_bounded_balanced_and_partition_invariant(spark):
    docs = documents(
        spark, [*read_fixture_rows(), {"doc_id": 999, "text": "rare", "lang": "xx"}]
    )
    sample = language_id._stratified_sample(docs, 40, seed=0)
    assert sample == language_id._stratified_sample(docs.repartition(7), 40, seed=0)
    counts = Counter(sample["lang"].to_pylist())
    assert len(sample) <= 40 and len(counts) == 5 and max(counts.values()) <= 16


@pytest.mark.parametrize(
    ("training", "expected"), [([], ("und", 0.0)), (["word"], ("en", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, training, expected):
    model = language_id.fit_language_classifier(
        documents(spark, make_document_rows(training))
    )
    predicted = language_id.with_language(
        documents(spark, make_document_rows(["text"])), model
    )
    assert_rows_equal(predicted.select("lang_pred", "score"), [expected])
    assert collect_tuples(language_id.with_language(documents(spark, []), model)) == []
