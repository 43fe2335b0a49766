"""Test Lempel-Ziv fingerprints against the exact Jaccard similarity of the phrase sets."""

from itertools import product

import pytest

from skyledger.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    parse_lz78,
    with_fingerprint,
    with_similarity,
)
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, make_dataframe, collect_tuples


def test_parse_lz78_emits_shortest_unseen_phrases():
    assert parse_lz78("abababaé") == ["a", "b", "ab", "aba", "é"]
    assert parse_lz78("aaaa") == ["a", "aa"]


def test_similarity_approximates_phrase_set_jaccard(spark):
    long_text = generate_text(1, 2000)
    pairs = [
        (long_text, long_text[:offset] + generate_text(2, 2000)[offset:])
        for offset in range(0, len(long_text), 1500)
    ]
    pairs += [
        (long_text, long_text),
        (long_text, "東京" * 500),
        ("abcabc", "abcd"),
        ("a", ""),
    ]
    similarities = make_dataframe(spark, "a string, b string", pairs).select(
        "*", fingerprint_similarity(fingerprint("a"), fingerprint("b"))
    )
    for left, right, estimate in collect_tuples(similarities):
        union = {*parse_lz78(left), *parse_lz78(right)}
        exact = len(set(parse_lz78(left)) & set(parse_lz78(right))) / len(union)
        assert estimate == pytest.approx(
            exact, abs=0.13 if len(union) > 128 and 0 < exact < 1 else 0
        )


def test_fingerprint_handles_edge_cases(spark):
    fingerprinted = with_fingerprint(
        documents(spark, make_edge_case_rows(), clashing=True)
    )
    by_text = dict(collect_tuples(fingerprinted, "text", "fingerprint"))
    assert (
        by_text[None] == by_text[""] == b""
        and max(map(len, by_text.values())) == 4 * 128
    )
    assert (
        len(set(collect_tuples(fingerprinted, "text", "fingerprint")))
        == len(by_text)
        == len(set(by_text.values())) + 1
    )
    assert set(
        collect_tuples(
            fingerprinted.select(fingerprint_similarity("fingerprint", "fingerprint"))
        )
    ) == {(1.0,)}
    assert collect_tuples(
        make_dataframe(spark, "a binary, b binary", [(None, b"")]).select(
            fingerprint_similarity("a", "b")
        )
    ) == [(None,)]
    assert collect_tuples(with_fingerprint(documents(spark, []))) == []


def test_shared_parsing_matches_independent_fingerprints(spark):
    long_text = generate_text(1, 300)
    texts = [
        None,
        "",
        "aaa",
        "aaab",
        long_text,
        long_text[:700],
        long_text[:701] + "é" + long_text[701:],
        long_text + long_text,
        generate_text(2),
    ]
    pairs = make_dataframe(
        spark, "text string, edit string", product(texts[::2], texts)
    )
    text_fingerprint = fingerprint("text")
    edit_fingerprint = fingerprint("edit")
    expected = pairs.withColumns(
        {
            "fingerprint": text_fingerprint,
            "edit_fingerprint": edit_fingerprint,
            "near_edit": fingerprint_similarity(text_fingerprint, edit_fingerprint),
        }
    )
    assert_rows_equal(with_similarity(pairs, "edit"), expected)
