"""Audit replicas of a WARC archive using Merkle trees.

One tree is built per file and replica. A level-0 node hashes, in order, the records that start in one offset
range, and a parent node hashes up to ``fanout`` children. Ranges are fixed by offset, so the trees stay aligned
across replicas regardless of corruption. The audit compares roots and descends only into mismatched nodes, so
the number of rows shuffled by the comparison is proportional to the damage.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
)

from skyledger.llm.warc import read_records
from skyledger.scratch import materialize


class MerkleForest(NamedTuple):
    """Merkle trees for the files in a set of replicas.

    ``levels`` is ordered from the leaves (offset ranges) to the roots. Each node has a ``replica``, ``file``,
    ``node`` index, ``digest``, and an ``intact`` flag that is true if all records below it are intact.
    """

    replicas: Sequence[str]
    records: DataFrame
    levels: list[DataFrame]
    range_bytes: int
    fanout: int

    @property
    def roots(self) -> DataFrame:
        """The root nodes: one row per replica and non-empty file."""
        return self.levels[-1].drop("node")


def _build_parent_level(
    children: DataFrame, position_col: str, bucket_width: int, level: int
) -> DataFrame:
    """Bucket children by ``position_col`` and hash each bucket. The digest also covers the positions and the level."""
    entry = concat(unhex(lpad(F.hex(position_col), 16, "0")), "digest")
    sorted_entries = array_join(
        transform(sort_array(collect_list(entry)), lambda x: F.hex(x)), ""
    )
    digest = unhex(sha2(concat(lit(f"{level}:"), sorted_entries), 256))
    return materialize(
        children.groupBy(
            "replica", "file", expr(f"{position_col} div {bucket_width}").alias("node")
        ).agg(digest.alias("digest"), bool_and("intact").alias("intact"))
    )


def build_merkle_trees(
    records: DataFrame,
    replicas: Sequence[str],
    *,
    range_bytes: int = 64 << 10,
    fanout: int = 32,
) -> MerkleForest:
    """Build Merkle trees from the output of ``warc.read_records``. The largest file determines the tree height."""
    if range_bytes < 1 or fanout < 2:
        raise ValueError("a range needs a byte and a node two children")
    records = materialize(records)
    (max_offset,) = records.agg(coalesce(F.max("offset"), lit(0))).first()
    levels = [_build_parent_level(records, "offset", range_bytes, 0)]
    while range_bytes * fanout ** (len(levels) - 1) <= max_offset:
        levels.append(_build_parent_level(levels[-1], "node", fanout, len(levels)))
    return MerkleForest(list(replicas), records, levels, range_bytes, fanout)


def _is_suspect(replica_count: int) -> Column:
    """Return an aggregate that is true if a node or record has mismatched digests, or a missing or corrupt copy."""
    return (
        (size(collect_set("digest")) > 1)
        | (count("*") < replica_count)
        | ~bool_and("intact")
    )


def _filter_children(
    children: DataFrame, position_col: str, bucket_width: int, parents: DataFrame
) -> DataFrame:
    parent_keys = parents.selectExpr("file", "node AS parent")
    keyed_children = children.withColumn(
        "parent", expr(f"{position_col} div {bucket_width}")
    )
    return keyed_children.join(parent_keys, ["file", "parent"], "left_semi")


def find_suspect_ranges(forest: MerkleForest) -> DataFrame:
    """Search top-down for the ``file`` and ``node`` of each range that is not intact and identical in all replicas."""
    suspects = None
    for nodes in reversed(forest.levels):
        candidates = (
            nodes
            if suspects is None
            else _filter_children(nodes, "node", forest.fanout, suspects)
        )
        compared = candidates.groupBy("file", "node").agg(
            _is_suspect(len(forest.replicas)).alias("in_doubt")
        )
        suspects = materialize(compared.filter("in_doubt").drop("in_doubt"))
    return suspects


def find_damaged_records(forest: MerkleForest) -> DataFrame:
    """Return one row per record copy that fails the audit: ``replica``, ``file``, ``offset`` and ``problem``.

    The expected state at each offset is decided by plurality vote. A replica votes for its intact record, or for
    absence if it has no record there; a record wins a tie with absence. ``length``, ``url`` and ``repair_from``
    (a replica with a good copy) describe the winning record. Without one, only ``length`` is set, from the record
    that was found. ``problem`` is one of:

    - ``corrupt``: the bytes fail their own checksums, even if all replicas agree on them.
    - ``altered``: the record is intact but differs from the expected one.
    - ``missing`` or ``extra``: no record starts where one is expected, or vice versa. Bytes deleted or inserted
      mid-file shift the later records, which are then reported as both.
    - ``disputed``: different intact records are tied for the most votes.
    """
    record_copy = struct("replica", "digest", "intact", "length", "url")
    suspect_offsets = (
        _filter_children(
            forest.records, "offset", forest.range_bytes, find_suspect_ranges(forest)
        )
        .groupBy("file", "offset")
        .agg(
            sort_array(collect_list(record_copy)).alias("copies"),
            _is_suspect(len(forest.replicas)).alias("in_doubt"),
        )
        .filter("in_doubt")
    )
    votes_sql = (
        "size(filter(copies, other -> other.intact AND other.digest = one.digest))"
    )
    problem_sql = """CASE
        WHEN NOT found.intact THEN 'corrupt'
        WHEN size(leading) > votes AND array_contains(leading.replica, replica) THEN 'disputed'
        WHEN size(leading) = 0 THEN IF(found IS NULL, NULL, 'extra')
        WHEN found IS NULL THEN 'missing'
        WHEN NOT array_contains(leading.replica, replica) THEN 'altered'
    END"""
    absent_count_sql = f"{len(forest.replicas)} - size(copies)"
    return (
        suspect_offsets.withColumn(
            "votes", expr(f"array_max(transform(copies, one -> {votes_sql}))")
        )
        .withColumn(
            "leading",
            expr(
                f"filter(copies, one -> one.intact AND {votes_sql} = votes AND votes >= {absent_count_sql})"
            ),
        )
        .withColumn("right", expr("IF(size(leading) = votes, get(leading, 0), NULL)"))
        .withColumn("replica", explode(lit(list(forest.replicas))))
        .withColumn(
            "found", expr("get(filter(copies, one -> one.replica = replica), 0)")
        )
        .selectExpr(
            "replica",
            "file",
            "offset",
            f"{problem_sql} AS problem",
            "coalesce(right.length, found.length) AS length",
            "right.url",
            "right.replica AS repair_from",
        )
        .filter("problem IS NOT NULL")
    )


def audit_replicas(spark: SparkSession, replica_paths: dict[str, str]) -> DataFrame:
    """Run ``find_damaged_records`` on directories keyed by replica name. Healthy or empty replicas yield no rows."""
    return find_damaged_records(
        build_merkle_trees(read_records(spark, replica_paths), list(replica_paths))
    )
