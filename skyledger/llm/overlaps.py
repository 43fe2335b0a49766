"""Compute pairwise overlaps of two bounded row blocks: one tile of the incidence matrix times its transpose."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.arrays import concat_ranges, run_starts, split_by_weight

# Approximate limit on the number of elements in a temporary array.
_MAX_CELLS = 1 << 20
# Use dense multiplication for columns that contribute to more than 1 / _DENSE_THRESHOLD of the tile's cells.
_DENSE_THRESHOLD = 300


class _Block(NamedTuple):
    """A block of matrix rows in a compressed sparse column layout."""

    height: int
    columns: np.ndarray
    weights: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Block:
        columns, weights = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("columns", "weights")
        )
        row_idx = np.repeat(
            np.arange(len(rows), dtype=np.int32),
            pc.list_value_length(rows["columns"]).to_numpy(),
        )
        order = np.argsort(columns)
        starts = run_starts(columns[order])
        first_idx = order[starts]
        return cls(
            len(rows),
            columns[first_idx],
            weights[first_idx],
            starts,
            np.diff(starts, append=len(order)),
            row_idx[order],
        )

    def rows_in(self, col_idx: np.ndarray) -> np.ndarray:
        return self.rows[concat_ranges(self.starts[col_idx], self.counts[col_idx])]

    def dense(self, col_idx: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(col_idx), self.height))
        matrix[
            np.repeat(np.arange(len(col_idx)), self.counts[col_idx]),
            self.rows_in(col_idx),
        ] = 1
        return matrix


def _compute_overlaps(left: _Block, right: _Block) -> np.ndarray:
    """Sum the weighted outer products of the shared columns. Counts are small enough to be exact in float64."""
    overlaps = np.zeros((left.height, right.height))
    _, left_shared, right_shared = np.intersect1d(
        left.columns, right.columns, assume_unique=True, return_indices=True
    )
    pair_counts = left.counts[left_shared] * right.counts[right_shared]
    is_dense = pair_counts * _DENSE_THRESHOLD > overlaps.size

    left_cols = left_shared[is_dense]
    right_cols = right_shared[is_dense]
    for span in split_by_weight(
        np.full(len(left_cols), max(overlaps.shape)), _MAX_CELLS
    ):
        overlaps += (
            left.dense(left_cols[span]).T * left.weights[left_cols[span]]
        ) @ right.dense(right_cols[span])

    left_cols = left_shared[~is_dense]
    right_cols = right_shared[~is_dense]
    for span in split_by_weight(pair_counts[~is_dense], _MAX_CELLS):
        col_idx = np.repeat(right_cols[span], left.counts[left_cols[span]])
        cells = np.repeat(
            left.rows_in(left_cols[span]), right.counts[col_idx]
        ) * right.height + right.rows_in(col_idx)
        np.add.at(
            overlaps.ravel(),
            cells,
            np.repeat(right.weights[col_idx].astype(float), right.counts[col_idx]),
        )
    return overlaps


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each left and right row with its connected component's root (a left row index), or -1 if isolated."""
    left_roots = np.full(adjacency.shape[0], -1)
    right_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        frontier = [root] if left_roots[root] < 0 else []
        while len(frontier):
            left_roots[frontier] = root
            neighbors = np.flatnonzero(
                adjacency[frontier].any(axis=0) & (right_roots < 0)
            )
            right_roots[neighbors] = root
            frontier = np.flatnonzero(
                adjacency[:, neighbors].any(axis=1) & (left_roots < 0)
            )
    return left_roots, right_roots


def find_tile_links(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked ``row`` in the tile with its similar-document count (``links``) and component root (``hub``).

    Rows are linked when their Jaccard similarity is at least ``threshold``. Each row is ``on_left``, ``on_right``
    or, in a diagonal tile, both. Pairs are aggregated within the task and never emitted.
    """
    left = rows.filter(rows["on_left"])
    right = rows.filter(rows["on_right"])
    is_diagonal = len(left) == len(right) == len(rows)
    left_block = _Block.of(left)
    overlaps = _compute_overlaps(
        left_block, left_block if is_diagonal else _Block.of(right)
    )

    # Evaluate overlap / (left size + right size - overlap) >= threshold in place and without division.
    overlaps *= threshold.numerator + threshold.denominator
    overlaps -= threshold.numerator * left["size"].to_numpy()[:, None]
    adjacency = overlaps >= threshold.numerator * right["size"].to_numpy()

    row_ids = left["row"].to_numpy()
    copies = left["copies"].to_numpy()
    if is_diagonal:
        np.fill_diagonal(adjacency, True)
        roots = _find_component_roots(adjacency)[0]
        link_counts = np.einsum("ij,j", adjacency, copies) - copies
    else:
        row_ids = np.concatenate([row_ids, right["row"].to_numpy()])
        roots = np.concatenate(_find_component_roots(adjacency))
        link_counts = np.append(
            np.einsum("ij,j", adjacency, right["copies"].to_numpy()),
            np.einsum("ij,i", adjacency, copies),
        )
    has_links = link_counts > 0
    return pa.table(
        {
            "row": row_ids[has_links],
            "hub": row_ids[roots[has_links]],
            "links": link_counts[has_links],
        }
    )
