"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from skyledger.llm import jaccard, plans
from skyledger.session import temporary_settings
from tests.llm.corpora import (
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    generate_text,
    make_document_rows,
    tokenize,
)
from tests.support import assert_rows_equal, data_dir


def brute_force_clusters(rows, width=5, threshold=Fraction(4, 5)):
    token_lists = [tokenize(row["text"]) for row in rows]
    shingle_sets = [
        {
            b" ".join(tokens[i : i + width])
            for i in range(max(1, len(tokens) - width + 1))
        }
        - {b""}
        for tokens in token_lists
    ]
    degrees = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(left & right)) and overlap >= threshold * (
            len(left) + len(right) - overlap
        ):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                clusters[a] | clusters[b],
            )
            for member in merged:
                clusters[member] = merged
    for row, shingles, cluster, degree in zip(rows, shingle_sets, clusters, degrees):
        yield row["doc_id"], len(shingles), min(
            {rows[i]["doc_id"] for i in cluster} - {None}, default=None
        ), degree


def generate_near_duplicates(count, max_edits, seed=0):
    rng = random.Random(seed)
    words = generate_text(100 + seed, 200).split()
    for _ in range(count):
        edit_positions = set(rng.sample(range(200), rng.randint(0, max_edits)))
        yield " ".join(
            f"new{rng.randrange(3)}" if i in edit_positions else word
            for i, word in enumerate(words)
        )


def make_edge_case_documents():
    """Return a cluster near the threshold, a long chain, pairs exactly at the threshold, and boilerplate-heavy texts."""
    words = [f"w{i}" for i in range(400)]
    footer = generate_text(9, 40)
    chain = (" ".join(words[start : start + 60]) for start in range(0, 300, 5))
    prefixes = (" ".join(words[340 : 340 + size]) for size in (7, 8, 9, 11, 44, 54))
    boilerplate_texts = (f"{generate_text(i, i % 9)} {footer}" for i in range(40))
    texts = [
        *generate_near_duplicates(90, 6),
        *chain,
        *prefixes,
        *boilerplate_texts,
        *[generate_text(4).upper()] * 30,
    ]
    random.Random(1).shuffle(texts)
    return [
        *make_edge_case_rows(),
        *({"doc_id": 100 + i, "text": text} for i, text in enumerate(texts)),
    ]


def test_small_blocks_count_each_link_exactly_once(spark):
    rows = make_edge_case_documents()
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = jaccard.find_similar_documents(
            documents(spark, rows, clashing=True), block_rows=4, block_bytes=20_000
        )
        assert_rows_equal(actual, brute_force_clusters(rows))


def test_tile_pruning_preserves_connected_components(spark):
    rows = make_edge_case_documents()
    actual = jaccard.find_similar_documents(
        documents(spark, rows), count_links=False, block_rows=4, block_bytes=20_000
    )
    assert_rows_equal(actual, [row[:3] for row in brute_force_clusters(rows)])


def test_custom_shingle_width_and_threshold_with_large_blocks(spark):
    rows = make_edge_case_documents()
    actual = jaccard.find_similar_documents(
        documents(spark, rows), width=2, similarity=0.9
    )
    assert_rows_equal(actual, brute_force_clusters(rows, 2, Fraction(9, 10)))


def test_fixture_corpus_matches_brute_force(spark):
    assert_rows_equal(
        plans.near_duplicate_groups(spark, data_dir("sf0.001")),
        brute_force_clusters(read_fixture_rows()),
    )


@pytest.fixture
def counts(monkeypatch):
    """Record the number of tiles in each matrix product."""
    original_tiles, tile_counts = jaccard._tiles, []
    monkeypatch.setattr(
        jaccard,
        "_tiles",
        lambda *args: tile_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    return tile_counts


def test_counts_links_in_large_dense_cluster_without_full_self_join(spark, counts):
    rows = make_document_rows(
        [*generate_near_duplicates(600, 2), *generate_near_duplicates(8, 9)]
    )
    assert_rows_equal(
        jaccard.find_similar_documents(documents(spark, rows), block_rows=10),
        brute_force_clusters(rows),
    )
    assert sum(counts) < 200


def test_deduplicates_large_cluster_to_one_document_with_linear_tile_count(
    spark, counts
):
    cluster_rows = [
        {"doc_id": 1000 - i, "text": text}
        for i, text in enumerate(generate_near_duplicates(600, 2))
    ]
    rows = [
        *make_edge_case_rows(),
        *cluster_rows,
        {"doc_id": None, "text": cluster_rows[0]["text"]},
    ]
    docs = documents(spark, rows, clashing=True)
    deduplicated = jaccard.drop_near_duplicates(docs, block_rows=10)

    expected = {
        (row["doc_id"], row["text"])
        for row in [*make_edge_case_rows(), cluster_rows[-1]]
        if row["text"] != "two\twords\n"
    }
    assert_rows_equal(deduplicated.select("doc_id", "text"), expected)
    assert deduplicated.columns == docs.columns and sum(counts) < 200


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_has_no_links(spark, texts):
    assert_rows_equal(
        jaccard.find_similar_documents(documents(spark, make_document_rows(texts))),
        brute_force_clusters(make_document_rows(texts)),
    )
