"""Test license signatures, the keyword prefilter, and suppression of overlapping detections."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import plans
from skyledger.llm.license_rules import SIGNATURES, Signature
from skyledger.llm.licenses import with_licenses
from tests.llm.corpora import (
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    make_document_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_tuples

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    'Licensed under the Apache License, Version 2.0 (the "License")': ["apache-2"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "a Creative Commons Attribution-ShareAlike licence": ["cc-by-sa"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License version 3": ["agpl-3"],
    "dual: GPLv2 or the 3-clause BSD license": ["bsd-3-clause", "gpl-2"],
    "This is NOT licensed under the MIT License.": [],
    "Copyright (c) 2020 Elm Ltd. All rights reserved.": ["all-rights-reserved"],
    "Tous droits réservés": ["all-rights-reserved"],
    "Er kam mit dem Zug, under the summit licenses": [],
}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def signature_to_regex(signature):
    return signature.pattern.replace("_", "[^ ]+").replace("#", "(19|20)[0-9][0-9]")


def brute_force_detections(text, signatures):
    """Match every signature against the full text without prefiltering, then resolve overlaps pairwise."""
    normalized = "".join(f" {word}" for word in tokenize(text))
    detections = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()) - 1,
            rule_id,
            signature.priority,
        )
        for rule_id, signature in enumerate(signatures)
        for match in re.finditer(
            f" (?:{signature_to_regex(signature)})(?![^ ])", normalized
        )
    ]

    def suppresses(detection, other):
        if detection[3] != other[3]:
            return (
                detection[3] > other[3]
                and detection[0] <= other[1]
                and other[0] <= detection[1]
            )
        return (
            detection[0] <= other[0]
            and other[1] <= detection[1]
            and (detection[:2] != other[:2] or detection[2] < other[2])
        )

    return sorted(
        (*detection[:3], any(suppresses(other, detection) for other in detections))
        for detection in detections
    )


def assert_detections(spark, texts, signatures):
    scanned = with_licenses(
        documents(spark, make_document_rows(texts), clashing=True), signatures
    )
    for text, detections in collect_tuples(scanned, "text", "detections"):
        actual = [
            (
                detection["first_word"],
                detection["last_word"],
                detection["rule"],
                detection["suppressed"],
            )
            for detection in detections
        ]
        assert actual == brute_force_detections(text, signatures), text


def test_assigns_most_specific_license_label(spark):
    assert (
        dict(
            collect_tuples(
                with_licenses(documents(spark, make_document_rows(NOTICES))),
                "text",
                "labels",
            )
        )
        == NOTICES
    )


def test_keyword_prefilter_has_no_false_negatives(spark):
    examples = []
    for signature in SIGNATURES:

        @settings(max_examples=6, derandomize=True, database=None, deadline=None)
        @given(
            st.from_regex(
                signature.pattern.replace("_", "word").replace("#", "2020"),
                fullmatch=True,
            )
        )
        def collect_examples(example):
            assert set(example.split()) & set(signature.keywords.split()), signature
            examples.append(example)

        collect_examples()
    assert len(SIGNATURES) > 200
    assert_detections(
        spark, [", ".join(examples[start::150]) for start in range(150)], SIGNATURES
    )


def test_suppression_with_dense_overlaps(spark):
    patterns = ["a", "a b", "b a", "a( a)+", "b _ a", "a b", "c( _){0,6} b"]
    signatures = [
        Signature("x", 10 + rule_id % 2, "a b", pattern)
        for rule_id, pattern in enumerate(patterns)
    ]
    rng = random.Random(2)
    assert_detections(
        spark, [" ".join(rng.choices("aabc", k=size)) for size in range(80)], signatures
    )


def test_report_includes_baseline_phrase_matches(spark, tmp_path):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }

    def build_expected_row(row):
        words = tokenize(row["text"])
        matches = [
            (start, label)
            for phrase, label in phrases.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            row["doc_id"],
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    rows = [
        *make_edge_case_rows(),
        *read_fixture_rows(),
        *make_document_rows(
            [*NOTICES, "CC-BY-NC; " * 20_000, "cc by nc ", "éunder the mit license"]
        ),
    ]
    report = plans.license_report(spark, write_corpus(tmp_path, rows))
    assert_rows_equal(report.drop("labels", "score"), map(build_expected_row, rows))
    assert ("cc-by-nc", "cc-by-nc,cc-by-nc-sa", 0.6) in collect_tuples(
        report, "base_labels", "labels", "score"
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(report))


def test_handles_empty_input(spark):
    assert collect_tuples(with_licenses(documents(spark, []))) == []
