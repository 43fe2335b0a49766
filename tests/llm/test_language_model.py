"""Test Gibbs sampling against exact enumeration, and check that scores form a valid probability distribution."""

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from skyledger.llm import plans
from skyledger.llm.language_model import score_documents
from skyledger.llm.seating import PitmanYorParams, log_stirling
from tests.llm.corpora import (
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    make_document_rows,
    tokenize,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_tuples


def exact_table_count_posterior(params, observations, parent_probs):
    """Compute the posterior over table counts per dish by enumerating all Chinese restaurant process seatings."""
    seatings = {(): 1.0}
    for dish in observations:
        next_seatings = Counter()
        for tables, prob in seatings.items():
            next_seatings[(*tables, (dish, 1))] += (
                prob * params.spare(len(tables)) * parent_probs[dish]
            )
            for i, (table_dish, size) in enumerate(tables):
                if table_dish == dish:
                    next_seatings[
                        (*tables[:i], (dish, size + 1), *tables[i + 1 :])
                    ] += prob * (size - params.discount)
        seatings = next_seatings
    posterior = Counter()
    for tables, prob in seatings.items():
        posterior[
            tuple(np.bincount([dish for dish, _ in tables]).tolist())
        ] += prob / sum(seatings.values())
    return posterior


def test_gibbs_sampler_converges_to_exact_posterior():
    params = PitmanYorParams(0.6, 1.5)
    parent_probs = np.array([0.5, 0.2])
    num_chains = 40_000
    rng = np.random.default_rng(1)
    customers = np.tile([4, 3], num_chains)
    tables = np.ones((num_chains, 2), int)
    for _ in range(15):
        weights = params.draw_rates(tables.sum(axis=1), rng)[:, None] * parent_probs
        tables = params.draw_tables(customers, weights.ravel(), rng).reshape(
            num_chains, 2
        )
    outcome_counts = Counter(map(tuple, tables.tolist()))
    for outcome, prob in exact_table_count_posterior(
        params, [0, 1, 0, 0, 1, 1, 0], parent_probs
    ).items():
        assert outcome_counts[outcome] / num_chains == pytest.approx(prob, abs=0.01)


@pytest.mark.parametrize("weight", [0.01, 20.0, 700.0, 30_000.0])
def test_table_sampling_approximates_exact_distribution_for_large_counts(weight):
    customers, tables = 2000, np.arange(2001)
    log_weights = log_stirling(customers, 0.8)[customers] + tables * np.log(weight)
    mean = np.average(tables, weights=np.exp(log_weights - log_weights.max()))
    std = (
        np.average(
            (tables - mean) ** 2, weights=np.exp(log_weights - log_weights.max())
        )
        ** 0.5
    )
    samples = PitmanYorParams(0.8, 1).draw_tables(
        np.full(5000, customers), np.full(5000, weight), np.random.default_rng(2)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.02, abs=0.5)
    assert samples.std() == pytest.approx(std, rel=0.1, abs=0.2)


def test_probabilities_sum_to_one_and_are_partition_invariant(spark):
    # The training texts are very short, so texts longer than six words have negligible probability mass.
    training = ["a b", "a", "b", "", "a b", "b"] * 50
    all_texts = [
        " ".join(words)
        for size in range(7)
        for words in product(["a", "b", "unseen"], repeat=size)
    ]
    docs = documents(spark, make_document_rows([*training, *all_texts]), clashing=True)

    def score_held_out(docs):
        scored = score_documents(
            docs, col("doc_id") < len(training), burn_in=0, samples=2, block_bytes=6000
        )
        return scored.filter("NOT trained").select("doc_id", "score")

    scored = score_held_out(docs)
    assert 0.999 < sum(10**score for _, score in collect_tuples(scored)) <= 1
    assert_rows_equal(score_held_out(docs.repartition(3)), scored)


def test_score_matches_closed_form_for_singleton_counts(spark):
    context_params = PitmanYorParams(0.5, 1.0)
    root_params = PitmanYorParams(0.25, 2.0)
    docs = documents(spark, make_document_rows(["a b", "A c"]))
    scored = score_documents(
        docs,
        col("doc_id") == 0,
        contexts=context_params,
        root=root_params,
        burn_in=0,
        samples=1,
    )
    unknown_prob = (2 + 0.25 * 3) / 4 / (2 + 3)
    known_prob = (1 - 0.25) / (2 + 3) + unknown_prob
    text_prob = (1 - 0.5 + 1.5 * known_prob) / 2 * (1.5 * unknown_prob / 2) * known_prob
    assert_rows_equal(
        scored.filter("doc_id = 1").select("score", "perplexity"),
        [(math.log10(text_prob), text_prob ** (-1 / 3))],
    )


def test_counts_and_unigram_scores_are_exact_and_model_beats_baseline(spark, tmp_path):
    rows = [*read_fixture_rows(), *make_edge_case_rows()]
    token_lists = [[*tokenize(row["text"]), None] for row in rows]
    held_out = [
        row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0
        for row in rows
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(token_lists, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()

    def build_expected_row(row, tokens, is_held_out):
        unigram_score = math.fsum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        return (
            row["doc_id"],
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            unigram_score,
        )

    scores = plans.language_model_scores(spark, write_corpus(tmp_path, rows))
    assert_rows_equal(
        scores.drop("score", "perplexity"),
        map(build_expected_row, rows, token_lists, held_out),
    )
    unigram_score, model_score = (
        scores.filter("held_out").groupBy().sum("base_score", "score").first()
    )
    assert unigram_score < model_score < 0


@pytest.mark.parametrize("texts", [[], ["never trained on", None]])
def test_all_tokens_are_unknown_without_training_data(spark, texts):
    scored = score_documents(
        documents(spark, make_document_rows(texts)), lit(None), burn_in=0, samples=1
    )
    assert_rows_equal(
        scored.select("n_known", "train_tokens", "unigram_score", "score"),
        [(0, 0, 0.0, 0.0)] * len(texts),
    )
