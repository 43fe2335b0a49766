"""Test pre-tokenization against the reference regex and token IDs against tiktoken."""

from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import bpe, plans, pretokens
from tests.llm.corpora import (
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    make_document_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, make_dataframe, collect_tuples

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXT = st.text("''  \n\tsrelvtdm1é²\xa0　.😀\x1c", max_size=12) | st.text(
    max_size=12
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(pretokens.get_vocabulary_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=8))
def test_pretokens_match_reference_regex(texts):
    actual, counts = pretokens.split(pa.array(["skipped", *texts])[1:])
    expected = [regex.findall(PRETOKENIZER_PATTERN, text) for text in texts]
    assert [pretoken.decode() for pretoken in actual.tolist()] == [
        match for matches in expected for match in matches
    ]
    assert counts.tolist() == list(map(len, expected))


def test_encoding_with_small_blocks_matches_tiktoken_and_round_trips(
    spark, ranks, library
):
    rows = [*make_edge_case_rows(), *read_fixture_rows()]
    encoded = bpe.encode(
        documents(spark, rows, clashing=True), ranks, block_bytes=50_000
    )
    texts = ((row["doc_id"], row["text"] or "") for row in rows)
    expected = [
        (doc_id, library.encode_ordinary(text), text.encode()) for doc_id, text in texts
    ]
    assert sorted(collect_tuples(bpe.with_decoded(encoded, ranks)), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize("texts", [[], [None, ""], ["Hello, world"]])
def test_round_trip_digests_for_short_or_empty_input(spark, tmp_path, library, texts):
    def build_expected_row(doc_id, text):
        ids = library.encode_ordinary(text)
        return (
            doc_id,
            len(ids),
            *(
                sha256(part.encode()).hexdigest()
                for part in (" ".join(map(str, ids)), text)
            ),
        )

    result = plans.token_round_trip(
        spark, write_corpus(tmp_path, make_document_rows(texts))
    )
    assert_rows_equal(
        result,
        [build_expected_row(doc_id, text or "") for doc_id, text in enumerate(texts)],
    )


def test_null_or_unknown_token_ids_decode_to_null(spark, ranks):
    token_ids = make_dataframe(
        spark,
        "ids array<int>",
        [[[ranks[b"\xff"]]], [[]], [None], [[1, None]], [[1, 99_999]]],
    )
    assert collect_tuples(bpe.with_decoded(token_ids, ranks), "decoded") == [
        (b"\xff",),
        (b"",),
        (None,),
        (None,),
        (None,),
    ]


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError, match="every byte"):
        bpe.encode(documents(spark, []), {b"a": 0})
