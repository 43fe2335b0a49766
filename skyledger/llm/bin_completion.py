"""Bin packing by bin completion (Korf, 2002): a branch-and-bound search that fills one bin at a time.

Each node takes the largest remaining item and branches over the undominated completions of its bin. A branch is
pruned once it wastes too much space to beat the incumbent, which starts as the best-fit-decreasing packing.
Items of equal size are interchangeable, so the search tracks counts per size. Sets of sizes and of subset sums
are stored as integer bitsets.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

Bin = tuple[int, ...]


def _iter_bits_descending(bits: int, max_bit: int) -> Iterator[int]:
    """Yield the positions of the set bits, from ``max_bit`` downwards."""
    bits &= (2 << max_bit) - 1
    while bits:
        position = bits.bit_length() - 1
        yield position
        bits ^= 1 << position


def _dilate_bitset(bits: int, max_shift: int) -> int:
    """Return the union of ``bits`` shifted left by every amount from 0 to ``max_shift``."""
    shifted = 0
    while shifted < max_shift:
        step = min(shifted + 1, max_shift - shifted)
        bits |= bits << step
        shifted += step
    return bits


def best_fit_decreasing(sizes: Iterable[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that has room for it."""
    bins: list[list[int]] = []
    bins_by_residual = defaultdict(list)
    residual_bits = 0
    for size in sorted(sizes, reverse=True):
        if feasible_bits := residual_bits >> size:
            residual = size + (feasible_bits & -feasible_bits).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            residual_bits ^= (not bins_by_residual[residual]) << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_bits |= 1 << (residual - size)
    return list(map(tuple, bins))


def bin_count_lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    The space left beside items larger than half a bin counts as waste unless small enough items can fill it.
    """
    counts, waste, surplus = Counter(sizes), 0, 0
    for residual in range(1, (capacity + 1) // 2):
        surplus += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(0, -surplus)
        surplus = max(0, surplus)
    return -(-(sum(sizes) + waste) // capacity)


class _RemainingItems:
    """The multiset of items not yet assigned to a bin."""

    def __init__(self, sizes: Iterable[int]) -> None:
        self.counts = Counter(sizes)
        self.sizes = sum(1 << size for size in self.counts)

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                self.sizes ^= 1 << size

    def put_back(self, items: Bin) -> None:
        for size in items:
            self.counts[size] += 1
            self.sizes |= 1 << size

    def improves(self, completion: Bin, waste: int) -> bool:
        """Return whether ``completion`` is dominated.

        It is dominated if a remaining item could be added to it, or could replace several items or a smaller one.
        """
        single_item_sums = multi_item_sums = 0
        for size in completion:
            multi_item_sums |= (single_item_sums | multi_item_sums) << size
            single_item_sums |= 1 << size
        larger_sizes = (
            _dilate_bitset((single_item_sums | 1) << 1, waste - 1) if waste else 0
        )
        return bool(
            self.sizes & (larger_sizes | _dilate_bitset(multi_item_sums, waste))
        )

    def fillings(self, residual: int) -> Iterator[Bin]:
        """Yield every combination of items that fits the ``residual`` capacity, largest total first.

        Ties favor combinations without small items, which are easier to place later. The remaining items must be
        restored to the same state before each resumption of the generator.
        """
        sizes, subset_sums = [], [1]

        def iter_subsets_ending_at(index: int, total: int) -> Iterator[Bin]:
            size = sizes[index]
            for count in range(1, min(self.counts[size], total // size) + 1):
                if subset_sums[index] >> (total - count * size) & 1:
                    for larger_items in iter_subsets_with_sum(
                        index, total - count * size
                    ):
                        yield larger_items + (size,) * count

        def iter_subsets_with_sum(stop: int, total: int) -> Iterator[Bin]:
            if not total:
                yield ()
                return
            for index in range(stop):
                if subset_sums[index + 1] >> total & 1:
                    yield from iter_subsets_ending_at(index, total)

        # subset_sums[i] holds the totals reachable with the i largest sizes, so infeasible branches are skipped.
        mask = (2 << residual) - 1
        for size in _iter_bits_descending(self.sizes, residual):
            sums_with_size = 0
            for count in range(1, min(self.counts[size], residual // size) + 1):
                sums_with_size |= subset_sums[-1] << (count * size)
            sizes.append(size)
            subset_sums.append((subset_sums[-1] | sums_with_size) & mask)
            if sums_with_size >> residual & 1:
                yield from iter_subsets_ending_at(len(sizes) - 1, residual)
        for total in _iter_bits_descending(
            subset_sums[-1] & ~(1 << residual), residual
        ):
            yield from iter_subsets_with_sum(len(sizes), total)


def pack_by_bin_completion(
    sizes: Sequence[int], capacity: int, steps: int
) -> list[Bin]:
    """Pack items of sizes from 1 to ``capacity`` into the fewest bins found within ``steps`` search steps.

    The result is never worse than best-fit decreasing, and is optimal if the search ends before the step limit.
    """
    best_bins = best_fit_decreasing(sizes, capacity)
    lower_bound = bin_count_lower_bound(sizes, capacity)
    total_size = sum(sizes)
    remaining = _RemainingItems(sizes)
    current_bins = []
    total_waste = 0
    stack: list[tuple[int, Iterator[Bin]]] = []
    for _ in range(steps):
        if len(best_bins) == lower_bound:
            break
        if len(stack) == len(current_bins):
            largest = remaining.sizes.bit_length() - 1
            remaining.take((largest,))
            stack.append((largest, remaining.fillings(capacity - largest)))
        largest, completions = stack[-1]
        completion = next(completions, None)
        bin_waste = capacity - largest - sum(completion or ())
        if (
            completion is None
            or total_waste + bin_waste > (len(best_bins) - 1) * capacity - total_size
        ):
            remaining.put_back((largest,))
            stack.pop()
            if not stack:
                break
        else:
            remaining.take(completion)
            current_bins.append((largest, *completion))
            total_waste += bin_waste
            if not remaining.sizes:
                best_bins = list(current_bins)
            elif not remaining.improves(completion, bin_waste):
                continue
        last_bin = current_bins.pop()
        remaining.put_back(last_bin[1:])
        total_waste -= capacity - sum(last_bin)
    return best_bins
