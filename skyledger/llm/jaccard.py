"""Exact Jaccard similarity self-join on word shingles, computed as a blocked sparse incidence matrix product.

Documents with identical shingle sets are deduplicated into one row. Rows are bucketed by anchor and approximate
size (the ``family`` column), and large buckets are salted into blocks of bounded size. A block pair, or tile, is
multiplied only if its buckets share a prefix column and pass the size filter, which prunes nearly all of the
product. Each row pair appears in at most one tile, and no link (a pair that meets the threshold) is missed.

A very large cluster of near duplicates would still require all of its block pairs, so its rows are pre-clustered
in linear time (the ``settled`` column). They are then compared with all other rows, but not with each other.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    concat_ws,
    count,
    explode,
    floor,
    isnull,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    xxhash64,
)

from skyledger.llm.columns import temp_column_name
from skyledger.llm.incidence import build_shingle_matrix
from skyledger.llm.overlaps import find_tile_links
from skyledger.operators.skew import salted_join
from skyledger.scratch import materialize
from skyledger.spatial.components import connected_components

_BLOCK_ROWS = 2000
_BLOCK_BYTES = 12 << 20
# When sizing blocks, this many columns count as one additional row.
_COLUMNS_PER_ROW = 1000
# Set sizes within a bucket differ by at most this factor.
_SIZE_BUCKET_RATIO = 1.5


def _bucket_key(*extra_cols: str) -> Column:
    return xxhash64(
        "anchor", floor(log(_SIZE_BUCKET_RATIO, "size")), *extra_cols
    ).alias("family")


def _assign_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """Salt large buckets, adding the bucket's block count (``parts``) and the row's block index (``part``)."""
    num_blocks = ceil(
        F.sum(_COLUMNS_PER_ROW + size("columns")) / (_COLUMNS_PER_ROW * block_rows)
    )
    large_buckets = materialize(
        rows.groupBy("family").agg(num_blocks.alias("parts")).filter("parts > 1")
    )
    rows = salted_join(rows, large_buckets, ["family"], "row", "left").fillna(
        {"parts": 1}
    )
    return rows.withColumn("part", pmod(xxhash64("row", "family"), "parts"))


def _tiles(rows: DataFrame, threshold: Fraction, first_parts_only: bool) -> DataFrame:
    """Return candidate block pairs (``a``, ``b``) that may contain links not covered by pre-clustering."""
    prefix_index = (
        rows.select(
            "family",
            "parts",
            "settled",
            "size",
            explode(F.slice("columns", 1, "prefix")).alias("column"),
        )
        .groupBy("column", "family", "parts", "settled")
        .agg(
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            count("*").alias("rows"),
        )
    )
    numerator, denominator = threshold.as_integer_ratio()
    bucket_pairs = (
        prefix_index.alias("a")
        .join(prefix_index.alias("b"), "column")
        .filter(
            "a.family < b.family OR a.family = b.family AND least(a.rows, b.rows) > 1"
        )
        .filter(
            f"a.most * {denominator} >= b.least * {numerator} AND b.most * {denominator} >= a.least * {numerator}"
        )
        .filter("(a.settled = b.settled) IS NOT TRUE")
        .selectExpr(
            "a.family AS a", "b.family AS b", "a.parts AS a_parts", "b.parts AS b_parts"
        )
        .distinct()
    )
    last_part_expr = (
        "IF(i = 0 AND a != b, b_parts - 1, 0)"
        if first_parts_only
        else "IF(a = b, i, b_parts - 1)"
    )
    return (
        bucket_pairs.selectExpr("*", "explode(sequence(0, a_parts - 1)) AS i")
        .repartition("a", "b", "i")
        .selectExpr("*", f"explode(sequence(0, {last_part_expr})) AS j")
        .selectExpr("xxhash64(a, i) AS a", "xxhash64(b, j) AS b")
    )


def _multiply_blocks(
    rows: DataFrame, threshold: Fraction, first_parts_only: bool = False
) -> DataFrame:
    """Apply ``find_tile_links`` to every candidate tile and return the resulting links."""
    tiles = _tiles(rows, threshold, first_parts_only).selectExpr(
        "*", "explode(array_distinct(array(a, b))) AS block"
    )
    blocks = rows.selectExpr(
        "xxhash64(family, part) AS block", "row", "size", "copies", "columns", "weights"
    )
    return materialize(
        blocks.join(tiles, "block")
        .selectExpr("*", "block = a AS on_left", "block = b AS on_right")
        .groupBy("a", "b")
        .applyInArrow(
            lambda tile: find_tile_links(tile, threshold),
            "row bigint, hub bigint, links bigint",
        )
    )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.filter("row != hub").select("hub", "row")).toDF(
        "row", "component"
    )


def _find_dense_clusters(
    large_bucket_rows: DataFrame, threshold: Fraction
) -> DataFrame:
    """Cluster rows using first-block links only and return each bucket's largest component, labelled ``settled``."""
    components = _find_components(
        _multiply_blocks(large_bucket_rows, threshold, first_parts_only=True)
    )
    rows = large_bucket_rows.drop("settled").join(
        components.toDF("row", "settled"), "row"
    )
    sizes = rows.groupBy("family", "settled").count()
    largest = sizes.groupBy("family").agg(
        max_by("settled", struct("count", "settled")).alias("settled")
    )
    return materialize(
        salted_join(
            rows, materialize(largest), ["family", "settled"], "row", "left_semi"
        )
    )


def _find_cliques(clusters: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a subset of each cluster in which every pair of rows is linked.

    A cluster's core is the set of columns present in most of its rows. The overlap of two rows is at least the sum
    of their core weights minus the total core weight. A row is kept if it contributes half of the required overlap.
    """
    entries = clusters.selectExpr(
        "settled", "row", "size", "copies", "inline(arrays_zip(columns, weights))"
    )
    column_counts = entries.groupBy("settled", "columns", "weights").agg(
        count("*").alias("holders")
    )
    core = materialize(
        salted_join(
            column_counts,
            materialize(clusters.groupBy("settled").count()),
            ["settled"],
            "columns",
        )
        .filter("2 * holders > count")
        .selectExpr(
            "settled", "columns", "sum(weights) OVER (PARTITION BY settled) AS whole"
        )
    )
    numerator, denominator = threshold.as_integer_ratio()
    return materialize(
        salted_join(entries, core, ["settled", "columns"], "row")
        .groupBy("settled", "row", "size", "copies", "whole")
        .agg(F.sum("weights").alias("held"))
        .filter(
            f"{numerator + denominator} * (2 * held - whole) >= {2 * numerator} * size"
        )
    )


def _find_links(
    sets: DataFrame, threshold: Fraction, block_rows: int, count_links: bool
) -> DataFrame:
    """Return ``row``-to-``hub`` edges. With ``count_links``, ``links`` holds partial counts to be summed per row."""
    rows = _assign_blocks(
        sets.select("*", _bucket_key(), lit(None).cast("bigint").alias("settled")),
        block_rows,
    )
    if (large_bucket_rows := rows.filter("parts > 1")).isEmpty():
        return _multiply_blocks(rows, threshold)

    clusters = _find_dense_clusters(large_bucket_rows, threshold)
    members = (_find_cliques(clusters, threshold) if count_links else clusters).select(
        "row", "settled", "copies"
    )
    totals = materialize(members.groupBy("settled").agg(F.sum("copies").alias("total")))
    cluster_links = salted_join(members, totals, ["settled"], "row").selectExpr(
        "row", "settled", "total - copies"
    )
    rebucketed = materialize(
        sets.join(members.drop("copies"), "row", "left").select(
            "*", _bucket_key("settled")
        )
    )
    return _multiply_blocks(_assign_blocks(rebucketed, block_rows), threshold).union(
        cluster_links
    )


def _find_linked_sets(
    matrix: DataFrame, threshold: Fraction, block_rows: int, count_links: bool
) -> DataFrame:
    """Return the distinct shingle sets that have duplicates or links.

    Columns are ``digest``, the minimum ``doc_id``, ``copies``, ``component`` and, with ``count_links``, ``links``.
    """
    set_attributes = (
        any_value(name).alias(name)
        for name in ("size", "columns", "weights", "prefix", "anchor")
    )
    sets = materialize(
        matrix.filter("prefix > 0")
        .groupBy("digest")
        .agg(
            F.min("row").alias("row"),
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            *set_attributes,
        )
    )
    links = _find_links(sets, threshold, block_rows, count_links)
    sets = sets.select("digest", "row", "doc_id", "copies")
    if count_links:
        sets = sets.join(
            links.groupBy("row").agg(F.sum("links").alias("links")), "row", "left"
        )
    return materialize(
        sets.join(_find_components(links), "row", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "row"))
        .drop("row")
    )


def _parse_threshold(similarity: float) -> Fraction:
    threshold = Fraction(similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    return threshold


def find_similar_documents(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    count_links: bool = True,
    block_rows: int = _BLOCK_ROWS,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose ``width``-word shingle sets have a Jaccard similarity of at least ``similarity``.

    Returns each document's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in its connected
    component, including its own) and ``n_links`` (the number of other documents directly linked to it).

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words forms a single
    shingle, and a text with no words has no links. Duplicate rows link to each other. A document with a null
    ``doc_id`` is linked as usual, but is ignored when choosing the component ID.

    Each task holds about ``block_bytes`` of text, or multiplies two blocks of about ``block_rows`` rows. A very
    large cluster takes linear time if its texts are all close to one original. If only some of its pairs link,
    counting them requires every block pair; ``count_links=False`` skips that work and omits ``n_links``.
    """
    threshold = _parse_threshold(similarity)
    matrix = materialize(build_shingle_matrix(docs, width, threshold, block_bytes))
    linked_sets = _find_linked_sets(matrix, threshold, block_rows, count_links)
    component_ids = linked_sets.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    linked_sets = salted_join(
        linked_sets.drop("doc_id"), component_ids, ["component"], "digest"
    )
    return salted_join(matrix, linked_sets, ["digest"], "row", "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *(
            ["coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"]
            if count_links
            else []
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    block_rows: int = _BLOCK_ROWS,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each component from ``find_similar_documents``.

    Null IDs sort last, and ties are broken by text hash. Rows with the same ID and text are deduplicated.
    Documents with no words have no links, so they are kept. Text is shuffled only once.
    """
    threshold = _parse_threshold(similarity)
    matrix = materialize(build_shingle_matrix(docs, width, threshold, block_bytes))
    linked_sets = _find_linked_sets(
        matrix, threshold, block_rows, count_links=False
    ).select("digest", "component")
    join_key = temp_column_name()
    canonical_key = min_by(
        concat_ws(":", "doc_id", "version"),
        struct(isnull("doc_id"), "doc_id", "version"),
    )
    by_component = salted_join(matrix, linked_sets, ["digest"], "row", "left").groupBy(
        coalesce("component", "row")
    )
    return (
        docs.withColumn(join_key, concat_ws(":", "doc_id", xxhash64("text")))
        .dropDuplicates([join_key])
        .join(by_component.agg(canonical_key.alias(join_key)), join_key, "left_semi")
        .drop(join_key)
    )
