"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.operators.skew import salted_join
from skyledger.scratch import materialize
from skyledger.session import runs_on_executors

# Number of Arrow batches (10,000 edges each) that a task contracts at once; about 200 MB of working memory.
_BATCHES_PER_CHUNK = 200


def _local_components(edges: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a 2-by-n edge array and the leader (union-find root) of each node's local component.

    The leader is the node with the smallest hash, which is consistent across tasks.
    """
    nodes, positions = np.unique(edges.ravel(), return_inverse=True)
    multiplier = np.random.default_rng(seed).integers(
        2**63, dtype=np.uint64
    ) | np.uint64(1)
    hash_order = np.argsort(nodes.view(np.uint64) * multiplier)
    nodes = nodes[hash_order]
    left, right = np.argsort(hash_order)[positions].reshape(2, -1)
    parent = np.arange(len(nodes))
    while left.size:
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    return nodes, nodes[parent]


@runs_on_executors
def _contract_edge_chunks(
    batches: Iterator[pa.RecordBatch], seed: int, size: int | None
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, size)):
        edges = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        yield pa.record_batch(
            list(_local_components(edges, seed)), names=["node", "leader"]
        )


def connected_components(
    edges: DataFrame, max_local_edges: int = 1_000_000
) -> DataFrame:
    """Label each ``node`` in ``edges`` (two bigint columns) with a representative node of its ``component``.

    Each task contracts bounded chunks of edges. Nodes shared between chunks create edges between their
    leaders, which form a much smaller graph for the next pass. Each pass selects leaders with a new hash,
    so even a long path shrinks geometrically, and a high-degree node emits only one row per chunk.
    Once at most ``max_local_edges`` edges remain, they are contracted in a single task.
    """
    edges = materialize(edges.toDF("a", "b"))
    labels_by_pass: list[DataFrame] = []
    while edges.count() > max_local_edges:
        contract_chunks = partial(
            _contract_edge_chunks, seed=len(labels_by_pass), size=_BATCHES_PER_CHUNK
        )
        node_leaders = materialize(
            edges.repartitionByRange("a", "b")
            .mapInArrow(contract_chunks, "node bigint, leader bigint")
            .selectExpr("*", "min(leader) OVER (PARTITION BY node) AS component")
        )
        labels_by_pass.append(node_leaders.select("node", "component").distinct())
        edges = node_leaders.filter("leader != component").selectExpr(
            "component AS a", "leader AS b"
        )

    contract_all = partial(_contract_edge_chunks, seed=len(labels_by_pass), size=None)
    labels = materialize(
        edges.coalesce(1).mapInArrow(contract_all, "node bigint, component bigint")
    )
    for pass_labels in reversed(labels_by_pass):
        merged = salted_join(
            pass_labels,
            labels.toDF("component", "merged"),
            ["component"],
            "node",
            "left",
        )
        labels = merged.selectExpr("node", "coalesce(merged, component) AS component")
    return labels
