"""Bin packing by bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003).

Best-fit decreasing provides the initial incumbent. A branch-and-bound search then fills one bin at
a time, starting from the largest remaining item. It branches only on undominated completions, and
prunes a branch once its wasted space rules out a packing with fewer bins than the incumbent.

Sets of lengths and subset sums are stored as bitsets in Python integers.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

Bin = tuple[int, ...]


def pack_bins(lengths: Sequence[int], capacity: int, patience: int) -> list[Bin]:
    """Pack lengths from 1 to `capacity` into bins, using no more than best-fit decreasing does.

    The result is optimal unless the search hits more than `patience` dead ends (backtracks or
    dominated completions).
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    if len(incumbent) == lower_bound:
        return incumbent
    return _BinCompletionSearch(lengths, capacity, patience).improve(
        incumbent, lower_bound
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := residual_mask >> length:
            residual = length + _lowest_set_bit(feasible_mask)
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_mask |= 1 << (residual - length)
    return [tuple(items) for items in bins]


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count: total length plus unavoidable waste by large items."""
    counts, waste, carry = Counter(lengths), 0, 0
    for residual in range(1, (capacity + 1) // 2):
        carry += residual * (counts[residual] - counts[capacity - residual])
        waste = waste + max(0, -carry)
        carry = max(0, carry)
    return -(-(sum(lengths) + waste) // capacity)


class _BinCompletionSearch:
    """Depth-first branch-and-bound search over the unpacked items."""

    def __init__(self, lengths: Sequence[int], capacity: int, patience: int):
        self._capacity = capacity
        self._patience = patience
        self._total = sum(lengths)
        self._counts = [0] * (capacity + 1)
        self._present = 0
        self._adjust(lengths, 1)

    def improve(self, incumbent: list[Bin], lower_bound: int) -> list[Bin]:
        bins = []
        waste = 0
        branches = [self._completions()]
        while branches and len(incumbent) > lower_bound and self._patience >= 0:
            max_waste = (len(incumbent) - 1) * self._capacity - self._total
            completion = next(branches[-1], None)
            # Completions are ordered by increasing waste, so prune at the first one over the limit.
            if completion and waste + self._capacity - sum(completion) <= max_waste:
                bins.append(completion)
                waste += self._capacity - sum(completion)
                self._adjust(completion, -1)
                branches.append(self._completions())
                if not self._present:
                    incumbent = list(bins)
                continue
            self._patience -= 1
            branches.pop()
            if bins:
                waste -= self._capacity - sum(bins[-1])
                self._adjust(bins.pop(), 1)
        return incumbent

    def _adjust(self, items: Sequence[int], delta: int) -> None:
        for length in items:
            if not self._counts[length] or not self._counts[length] + delta:
                self._present ^= 1 << length
            self._counts[length] += delta

    def _left_beside(self, items: Bin) -> int:
        """Return the bitset of lengths still available after removing `items`."""
        exhausted = {
            length for length in items if items.count(length) >= self._counts[length]
        }
        return self._present & ~sum(1 << length for length in exhausted)

    def _completions(self) -> Iterator[Bin]:
        """Yield the undominated bins containing the largest item, in order of increasing waste."""
        if not self._present:
            return
        largest = self._present.bit_length() - 1
        residual = self._capacity - largest
        available_mask = self._left_beside((largest,))
        if available_mask >> residual & 1:
            yield (largest, residual)
            return
        # Try balanced pairs first to save the short items, which are best for filling final gaps.
        for shorter in _iter_set_bits_descending(available_mask, residual // 2):
            if self._counts[residual - shorter] > (largest, shorter).count(
                residual - shorter
            ):
                yield (largest, residual - shorter, shorter)
        subset_sums = self._sums_by_longest(residual)
        for target_sum in _iter_set_bits_descending(subset_sums[residual], residual):
            for completion in self._extensions((largest,), target_sum, subset_sums):
                if target_sum == residual and len(completion) == 3:
                    continue
                if not self._is_dominated(completion, residual - target_sum):
                    yield completion
                    continue
                self._patience -= 1
                if self._patience < 0:
                    return

    def _sums_by_longest(self, max_sum: int) -> list[int]:
        """For each length, return the bitset of subset sums up to `max_sum` using no longer item."""
        subset_sums, range_mask = [1], (2 << max_sum) - 1
        for length in range(1, max_sum + 1):
            reachable = subset_sums[-1]
            for _ in range(min(self._counts[length], max_sum // length)):
                reachable |= reachable << length & range_mask
            subset_sums.append(reachable)
        return subset_sums

    def _extensions(
        self, partial_bin: Bin, target_sum: int, subset_sums: list[int]
    ) -> Iterator[Bin]:
        """Yield each extension of `partial_bin` by items totalling `target_sum`, largest first."""
        stack = [(partial_bin, target_sum)]
        while stack:
            items, remaining = stack.pop()
            if not remaining:
                yield items
                continue
            candidates = [
                ((*items, length), remaining - length)
                for length in _iter_set_bits_descending(
                    self._left_beside(items), min(remaining, items[-1])
                )
                if self._can_finish(items, length, remaining, subset_sums)
            ]
            stack.extend(reversed(candidates))

    def _can_finish(
        self, items: Bin, length: int, remaining: int, subset_sums: list[int]
    ) -> bool:
        max_copies = min(
            self._counts[length] - items.count(length), remaining // length
        )
        return any(
            subset_sums[length - 1] >> remaining - n * length & 1
            for n in range(1, max_copies + 1)
        )

    def _is_dominated(self, completion: Bin, slack: int) -> bool:
        """Check if an excluded item fits in the slack or can replace a shorter item or several."""
        single_item_sums = multi_item_sums = 0
        for length in completion[1:]:
            multi_item_sums |= (multi_item_sums | single_item_sums) << length
            single_item_sums |= 1 << length
        dominating_lengths = multi_item_sums
        for gain in range(1, slack + 1):
            dominating_lengths |= (multi_item_sums | single_item_sums | 1) << gain
        return bool(dominating_lengths & self._left_beside(completion))


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _iter_set_bits_descending(bits: int, max_bit: int) -> Iterator[int]:
    bits &= (2 << max_bit) - 1
    while bits:
        yield (top_bit := bits.bit_length() - 1)
        bits ^= 1 << top_bit
