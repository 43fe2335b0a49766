"""Remove boilerplate: lines that are duplicated across many sites.

Each task builds a HyperLogLog sketch of the sites per line hash, and an aggregation merges the sketches, so
even a very frequent line costs only one small sketch per task. Exact distinct site counts are computed only
for lines whose estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from skyledger.llm.columns import (
    WHITE_SPACE,
    let,
    temp_column_name,
    whole_text,
    with_struct_fields,
)
from skyledger.operators.skew import salted_join
from skyledger.scratch import materialize, staged

# Estimates within this many standard errors of the threshold are verified with an exact count.
_STANDARD_ERRORS = 6
# Joins on the line hash are salted with the columns that identify each occurrence.
_OCCURRENCE_KEY = "doc_id, version, number"


def _split_lines() -> Column:
    return split(whole_text(), "\n")


def _explode_lines(docs: DataFrame, site: Column | str, min_chars: int) -> DataFrame:
    """Return a narrow row per line of at least ``min_chars``. ``doc_id`` and ``version`` identify the source text."""
    site = col(site) if isinstance(site, str) else site
    trimmed = btrim(col("line"), lit(WHITE_SPACE))
    return (
        docs.select(
            "doc_id",
            "text",
            xxhash64(site).alias("site"),
            xxhash64("text").alias("version"),
        )
        .select(
            "doc_id",
            "version",
            "site",
            posexplode(_split_lines()).alias("number", "line"),
        )
        .filter(length(trimmed) >= max(1, min_chars))
        .withColumn("line", xxhash64(trimmed))
    )


def _find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return line hashes found on at least ``min_sites`` sites, each with its minimum ``doc_id`` as ``first_doc``."""
    error_margin = math.ceil(
        min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    site_counts = lines.groupBy("line").agg(
        estimate.alias("sites"), F.min("doc_id").alias("first_doc")
    )
    candidates = materialize(
        site_counts.filter(col("sites") >= min_sites - error_margin)
    )
    is_above_margin = col("sites") > min_sites + error_margin
    confirmed = (
        salted_join(
            lines, candidates.filter(~is_above_margin), ["line"], _OCCURRENCE_KEY
        )
        .groupBy("line", "first_doc")
        .agg(count_distinct("site").alias("sites"))
        .filter(col("sites") >= min_sites)
    )
    return materialize(
        candidates.filter(is_above_margin)
        .unionByName(confirmed)
        .select("line", "first_doc")
    )


def _find_lines_to_remove(lines: DataFrame, boilerplate: DataFrame) -> DataFrame:
    """Collect each document's boilerplate line ``numbers``. ``firsts`` is the subset where it is the ``first_doc``."""
    first_doc_line_number = when(
        col("doc_id").eqNullSafe(col("first_doc")), col("number")
    )
    return (
        salted_join(lines, boilerplate, ["line"], _OCCURRENCE_KEY)
        .groupBy("doc_id", "version")
        .agg(
            collect_set("number").alias("numbers"),
            collect_set(first_doc_line_number).alias("firsts"),
        )
    )


def _is_original(lines: Column, first_seen: Column) -> Column:
    """Check whether the lines indexed by ``first_seen`` make up more than half of the text's characters."""
    return 2 * aggregate(
        first_seen, lit(0), lambda acc, i: acc + length(lines[i])
    ) > length("text")


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    retained_numbers = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    return struct(
        coalesce(
            array_join(transform(retained_numbers, lambda i: lines[i]), "\n"), "text"
        ).alias("text"),
        when(col("text") != "", size(lines))
        .otherwise(0)
        .cast("bigint")
        .alias("n_lines"),
        coalesce(array_size(line_numbers), lit(0)).cast("bigint").alias("n_removed"),
    )


def without_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    *,
    min_sites: int = 10,
    min_chars: int = 10,
    sketch_bits: int = 12,
    spare_originals: bool = False,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites from ``text``, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared after trimming whitespace. Lines shorter than ``min_chars``, such
    as blank lines and closing braces, repeat by chance and are always kept. Lines found on too few sites are
    also kept, however often those sites repeat them. Each HyperLogLog sketch has ``2 ** sketch_bits`` registers.

    An article copied to many sites looks like boilerplate, so every copy would be removed. With
    ``spare_originals``, a document keeps the boilerplate lines for which it has the smallest ``doc_id``, if they
    make up more than half of its text. Its other boilerplate is still removed. Null ids sort last, and all tied
    rows are eligible.

    All rows and other columns are preserved. Null text stays null and has zero lines; text that is entirely
    boilerplate becomes empty. Null sites count as one site. Document text is shuffled once.
    """
    temp_name = temp_column_name()
    removal = col(temp_name)
    with staged(_explode_lines(docs, site, min_chars)) as lines:
        removals = materialize(
            _find_lines_to_remove(
                lines, _find_boilerplate_lines(lines, min_sites, sketch_bits)
            )
        ).select(struct("*").alias(temp_name))

    def clean_text(lines: Column) -> Column:
        is_exempt = lit(spare_originals) & _is_original(lines, removal["firsts"])
        line_numbers = when(
            is_exempt, array_except(removal["numbers"], removal["firsts"])
        ).otherwise(removal["numbers"])
        return let(
            line_numbers, lambda line_numbers: _remove_lines(lines, line_numbers)
        )

    join_condition = col("doc_id").eqNullSafe(removal["doc_id"]) & (
        xxhash64("text") == removal["version"]
    )
    # Use a sort-merge join: the removals grow with the corpus, so they must not be broadcast.
    return with_struct_fields(
        docs.join(removals.hint("merge"), join_condition, "left"),
        let(_split_lines(), clean_text),
    ).drop(temp_name)
