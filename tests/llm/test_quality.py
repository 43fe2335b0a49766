"""Test quality metrics against a Python reference, and each rule's threshold. The low-quality texts are synthetic."""

import random
import re
from collections import Counter

from skyledger.llm import plans
from skyledger.llm.quality import Rule, with_quality
from tests.llm.corpora import (
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    generate_text,
    make_document_rows,
    write_corpus,
)
from tests.support import assert_rows_equal, data_dir, get_executed_plan, collect_tuples


def counted(row):
    text = row["text"] or ""
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        num_repeated_words,
    )
    return (
        row["doc_id"],
        len(words),
        *counts,
        len(words) < 50 or 2 * num_repeated_words > len(words),
    )


def test_counts_match_python_reference(spark, tmp_path):
    rng = random.Random(1)
    random_texts = ("".join(rng.choices("ab#  \n\r", k=size)) for size in range(100))
    rows = [
        *make_edge_case_rows(),
        *read_fixture_rows(),
        *make_document_rows(random_texts),
    ]
    result = plans.quality_verdicts(spark, write_corpus(tmp_path, rows))
    assert_rows_equal(result.select(result.columns[:7]), map(counted, rows))
    assert result.where("base_failed AND kept").isEmpty()


def test_each_rule_flags_expected_documents(spark):
    valid_text = generate_text(1, 160)
    lines = generate_text(1, 160).split("\n")
    cases = {
        valid_text: [],
        " ".join(valid_text.split()[:50]): [],
        " ".join(valid_text.split()[:49]): ["too_short"],
        None: ["too_short"],
        valid_text.replace("\n", " ") * 2: ["repeated_phrases"],
        valid_text + " " + "z" * 2000: ["word_length"],
        valid_text + "#" * 17: ["symbols"],
        re.sub(r"\b(the|of|and|to)\b", r"\1ish", valid_text): ["few_stop_words"],
        valid_text + " " + " ".join(map(str, range(1000, 1100))): ["few_letters"],
        valid_text.replace(" the ", " the!! ").replace(" of ", " of!! "): ["shouting"],
        valid_text + "\nhome" * 20: ["duplicate_lines"],
        "\n".join(f" • {line}" for line in lines): ["bullet_lines"],
        "\n".join(f"{line}.. " for line in lines): ["ellipsis_lines"],
    }
    result = with_quality(documents(spark, make_document_rows(cases), clashing=True))
    assert [
        row[1:]
        for row in sorted(collect_tuples(result, "doc_id", "failed_rules", "kept"))
    ] == [(failed_rules, not failed_rules) for failed_rules in cases.values()]
    assert result.columns.count("kept") == 1 and "a.b" in result.columns


def test_handles_custom_rules_and_empty_input(spark):
    docs = documents(spark, make_document_rows(["a b", "a b c"]))
    assert collect_tuples(
        with_quality(docs, [Rule("long", "n_words", most=2)]).where("kept"), "text"
    ) == [("a b",)]
    assert with_quality(docs, []).where("kept").count() == 2
    assert collect_tuples(with_quality(documents(spark, []))) == []


def test_quality_filter_matches_labels(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    result = (
        plans.quality_verdicts(spark, data_dir("sf0.01"))
        .where("n_words >= 50")
        .join(labels, "doc_id")
    )
    assert set(collect_tuples(result, "kept", "quality")) == {(True, 1), (False, 0)}


def test_filter_computes_metrics_once_without_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        with_quality(
            spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
        ).where("kept")
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("makeValid") == 1
