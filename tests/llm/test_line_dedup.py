"""Test boilerplate removal against exact distinct-site counts for each line."""

from collections import defaultdict

import pytest

from skyledger.llm import plans
from skyledger.llm.line_dedup import without_boilerplate
from tests.llm.corpora import (
    documents,
    read_fixture_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, data_dir, collect_tuples


def expected_deduplicated_rows(rows, min_sites):
    sites_by_line = defaultdict(set)
    for row in rows:
        for line in (row["text"] or "").split("\n"):
            if len(trimmed := line.encode().strip().decode()) >= 10:
                sites_by_line[trimmed].add(row.get("source"))
    for row in rows:
        lines = row["text"].split("\n") if row["text"] else []
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.encode().strip().decode()]) < min_sites
        ]
        yield row["doc_id"], row["text"] and "\n".join(retained_lines), len(lines), len(
            lines
        ) - len(retained_lines)


@pytest.mark.parametrize(("min_sites", "sketch_bits"), [(3, 12), (200, 6)])
def test_site_threshold_is_exact_even_with_low_precision_sketches(
    spark, min_sites, sketch_bits
):
    site_counts = [
        1,
        min_sites - 2,
        min_sites - 1,
        min_sites,
        min_sites + 1,
        3 * min_sites,
    ]
    rows = [
        {
            "doc_id": site % 50 or None,
            "source": f"site {site}" if site else None,
            "text": "short\n"
            + "".join(
                f"{' ' * (site % 2)}on {n} of the sites\r\n"
                for n in site_counts
                if site < n
            ),
        }
        for site in range(3 * min_sites)
    ]
    rows += [
        *rows[:1] * 40,
        *make_edge_case_rows(),
        {"doc_id": 7, "text": f"on {3 * min_sites} of the sites"},
    ]
    docs = documents(spark, rows, clashing=True)
    cleaned = without_boilerplate(docs, min_sites=min_sites, sketch_bits=sketch_bits)
    assert_rows_equal(
        cleaned.select("doc_id", "text", "n_lines", "n_removed"),
        expected_deduplicated_rows(rows, min_sites),
    )
    assert cleaned.columns == [*docs.columns, "n_removed"]


@pytest.mark.parametrize("sketch_bits", [4, 12])
def test_spare_originals_keeps_first_copy_and_removes_footer(spark, sketch_bits):
    article = generate_text(1)
    null_id_text = generate_text(2)
    unique_text = generate_text(3)
    footer = "\nAll rights are reserved."
    texts = [
        (0, unique_text + footer),
        (1, article + footer),
        (None, article),
        *[(n, article + footer) for n in (1, 2, 3)],
    ]
    texts += [*[(None, null_id_text)] * 3, (8, None), (9, "")]
    rows = [
        {"doc_id": doc_id, "text": text, "source": str(site)}
        for site, (doc_id, text) in enumerate(texts)
    ]
    docs = documents(spark, rows, clashing=True)
    cleaned = without_boilerplate(
        docs, min_sites=3, sketch_bits=sketch_bits, spare_originals=True
    )
    expected = [
        (0, unique_text, 1),
        (1, article, 1),
        (1, article, 1),
        (None, "", 5),
        (2, "", 6),
        (3, "", 6),
    ]
    expected += [*[(None, null_id_text, 0)] * 3, (8, None, 0), (9, "", 0)]
    assert_rows_equal(cleaned.select("doc_id", "text", "n_removed"), expected)


def test_fixture_corpus_matches_reference(spark):
    cleaned = plans.texts_without_boilerplate(spark, data_dir("sf0.01"))
    assert_rows_equal(
        cleaned.drop("source"),
        expected_deduplicated_rows(read_fixture_rows("sf0.01"), 10),
    )


def test_line_removals_are_joined_without_broadcast(spark, capsys):
    without_boilerplate(documents(spark, read_fixture_rows())).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_handles_empty_input(spark):
    assert collect_tuples(without_boilerplate(documents(spark, []))) == []
