"""Test each corpus pipeline stage on the previous stage's output. The injected low-quality documents are synthetic."""

import corpus_pipeline
from skyledger.scratch import materialize
from tests.llm.corpora import (
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)
from tests.support import collect_tuples

FOOTER = "Subscribe to the letter of the week."


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_texts = {1000 + n: generate_text(1000 + n, 200) for n in range(12)}
    injected_texts = {
        doc_id: f"{text}\n{FOOTER}" for doc_id, text in clean_texts.items()
    }
    injected_texts |= {
        2000: "12 34 " * 60,
        2001: generate_text(5).replace(" ", "### "),
        2002: clean_texts[1003] + " the end",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": str(doc_id)}
        for doc_id, text in injected_texts.items()
    ]
    docs = input_docs = documents(
        spark, [*read_fixture_rows(), *make_edge_case_rows(), *rows], clashing=True
    )

    removed_by_stage, remaining_ids = {}, set(injected_texts)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        texts = dict(collect_tuples(docs, "doc_id", "text"))
        removed_by_stage[name], remaining_ids = remaining_ids - set(
            texts
        ), remaining_ids & set(texts)
    assert removed_by_stage == {
        "language_id": {2000},
        "quality_rules": {2001},
        "line_dedup": set(),
        "near_duplicates": {2002},
    }
    assert {doc_id: texts[doc_id] for doc_id in remaining_ids} == clean_texts
    assert docs.filter(
        "n_chars != length(text) OR lang IS NULL OR score != 'extra'"
    ).isEmpty()

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert sorted(
        collect_tuples(pieces.filter("piece = 0"), "doc_id"), key=repr
    ) == sorted(collect_tuples(docs, "doc_id"), key=repr)


def test_packs_one_copy_of_article_regardless_of_source_count(spark, tmp_path):
    texts = [generate_text(1, 200)] * 3 + [generate_text(2, 200)] * 30
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "en", "source": str(doc_id)}
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(
        collect_tuples(
            corpus_pipeline.run(spark, write_corpus(tmp_path, rows)), "doc_id"
        )
    ) == [(0,), (3,)]


def test_corpus_without_language_labels_keeps_documents_containing_letters(
    spark, tmp_path
):
    docs = documents(
        spark,
        [
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(["word", "123", None])
        ],
    )
    assert collect_tuples(
        corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)), "doc_id"
    ) == [(0,)]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert packed.isEmpty() and "sequence_id" in packed.columns
