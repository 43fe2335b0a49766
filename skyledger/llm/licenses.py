"""Finding licenses and rights statements with ordered signature rules, in built-in functions only.

One pass over a text's words finds which keywords it has, and only signatures with such a keyword are tried.
They run over the words with their positions between them, as in ``<0>under<1>the``, so that a match tells
where it is.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    concat,
    element_at,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from skyledger.llm.columns import ascii_lower, let, whole_text, with_struct_fields
from skyledger.llm.license_rules import SIGNATURES, Signature

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSITION = r"<\d+>"
_SHORTHAND = str.maketrans(
    {" ": f"(?:{_POSITION})", "_": "(?:[^<]++)", "#": r"(?:(?:19|20)\d\d)"}
)
_RULES_SCHEMA = "array<struct<rule int, label string, priority int, keywords array<string>, pattern string>>"


def _build_rules_literal(signatures: Sequence[Signature]) -> Column:
    """The signatures as one constant, so that the plan is as small for hundreds as for one."""
    rules = [
        signature._asdict()
        | {
            "rule": number,
            "keywords": signature.keywords.split(),
            "pattern": f"{_POSITION}(?:{signature.pattern.translate(_SHORTHAND)})(?![^<])",
        }
        for number, signature in enumerate(signatures)
    ]
    return from_json(lit(json.dumps(rules)), _RULES_SCHEMA)


def _find_matches(words: Column, rules: Column) -> Column:
    """Every match of ``rules``, in the order of their first words."""

    def position(match: Column, which: int) -> Column:
        return substring_index(element_at(split(match, "<"), which), ">", 1).cast("int")

    def found(marked: Column, rule: Column) -> Column:
        return transform(
            regexp_extract_all(marked, rule["pattern"], 0),
            lambda match: struct(
                position(match, 2).alias("first_word"),
                position(match, -1).alias("last_word"),
                *(rule[name].alias(name) for name in ("rule", "label", "priority")),
            ),
        )

    marked = array_join(
        transform(words, lambda word, at: concat(lit("<"), at, lit(">"), word)), ""
    )
    marked = when(size(rules) > 0, marked)
    return let(
        marked,
        lambda marked: sort_array(
            flatten(transform(rules, lambda rule: found(marked, rule)))
        ),
    )


def _suppresses(one: Column, other: Column) -> Column:
    first, last = "first_word", "last_word"
    overlaps = (one[first] <= other[last]) & (other[first] <= one[last])
    contains = (one[first] <= other[first]) & (other[last] <= one[last])
    is_more = (one[last] - one[first] > other[last] - other[first]) | (
        one["rule"] < other["rule"]
    )
    return (overlaps & (one["priority"] > other["priority"])) | (
        contains & is_more & (one["priority"] == other["priority"])
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Mark the matches that another beats.

    One rule's matches do not overlap, so whatever overlaps a match is within ``reach`` places of it in the list.
    The work is therefore in proportion to the matches, not to their square.
    """
    longest = array_max(
        transform(matches, lambda match: match["last_word"] - match["first_word"] + 1)
    )

    def judged(match: Column, at: Column, reach: Column) -> Column:
        near = F.slice(matches, greatest(at + 1 - reach, lit(1)), 2 * reach + 1)
        return match.withField(
            "suppressed", exists(near, lambda other: _suppresses(other, match))
        )

    reach = longest * size(array_distinct(matches["rule"]))
    return let(
        reach,
        lambda reach: transform(matches, lambda match, at: judged(match, at, reach)),
    )


def with_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add each text's ``n_words``, its ``detections``, their distinct sorted ``labels``, and a ``score``.

    Words are runs of ASCII letters and digits and of any characters beyond ASCII, with A to Z in lower case.
    A detection has its ``first_word`` and ``last_word`` (from 0), the number of its ``rule`` in ``signatures``,
    that rule's ``label`` and ``priority``, and whether it is ``suppressed``. It is suppressed by one of a higher
    priority that overlaps it, or by one of the same priority that contains it; of two on the very same words,
    the earlier rule stands. Suppressed detections and denials give no label.

    ``score`` is the highest priority behind the labels, over 100. A text without labels, as a null or empty one
    is, scores 0. Rows are scanned alone, without a shuffle.
    """
    keywords = sorted(
        {keyword for signature in signatures for keyword in signature.keywords.split()}
    )
    all_keywords = split(lit(" ".join(keywords)), " ")
    all_rules = _build_rules_literal(signatures)

    def gated(present: Column) -> Column:
        worth_a_look = F.slice(
            all_rules, 1, when(size(present) > 0, len(signatures)).otherwise(0)
        )
        return F.filter(
            worth_a_look, lambda rule: arrays_overlap(rule["keywords"], present)
        )

    def summary(words: Column, detections: Column) -> Column:
        standing = F.filter(
            detections, lambda one: ~one["suppressed"] & one["label"].isNotNull()
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            detections.alias("detections"),
            sort_array(array_distinct(standing["label"])).alias("labels"),
            coalesce(array_max(standing["priority"]) / 100, lit(0.0)).alias("score"),
        )

    def scanned(words: Column) -> Column:
        rules = let(array_intersect(words, all_keywords), gated)
        detections = let(
            let(rules, lambda rules: _find_matches(words, rules)), _resolve_overlaps
        )
        return let(detections, lambda detections: summary(words, detections))

    return with_struct_fields(
        docs, let(regexp_extract_all(ascii_lower(whole_text()), lit(_WORD), 0), scanned)
    )
