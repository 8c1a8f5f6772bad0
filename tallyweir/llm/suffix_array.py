"""Blockwise suffix sorting with a difference cover.

Based on Kärkkäinen, "Fast BWT in Small Space by Blockwise Suffix Sorting", 2007. The suffixes at a
sparse sample of positions are ranked first. For any two positions, some shift smaller than
`COVER_PERIOD` maps both to sampled positions, so suffixes that share their first `COVER_PERIOD`
bytes can be ordered with one rank comparison, however long their common prefix is. The remaining
suffixes are then sorted one bucket at a time, so the full suffix array is never held in memory.
"""

from collections.abc import Iterator

import numpy as np

from tallyweir.llm.arrays import (
    LOW_BYTE_MASKS,
    mark_group_starts,
    sliding_uint64,
    get_group_extents,
    mix64,
)

COVER_PERIOD = 32
# A minimum-size set of residues whose pairwise differences cover every residue modulo the period.
DIFFERENCE_COVER = np.array([0, 1, 2, 3, 7, 11, 19])

_RESIDUES = np.arange(COVER_PERIOD)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)
_SAMPLED_AFTER = np.isin(
    (_RESIDUES[:, None] + _RESIDUES) % COVER_PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest shift that maps both into the cover.
_SHIFTS = (_SAMPLED_AFTER[:, None] & _SAMPLED_AFTER[None, :]).argmax(axis=2)
_SPLITTER_SAMPLES = 32


class SuffixSorter:
    """Sorts the suffixes of a single byte string."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._words = sliding_uint64(text, beyond=4 * COVER_PERIOD)
        self._ranks = self._rank_sample()

    def buckets(self, mask: np.ndarray, bucket_size: int) -> Iterator[np.ndarray]:
        """Yield the positions set in `mask` in suffix order, about `bucket_size` at a time."""
        n_buckets = -(-np.count_nonzero(mask) // bucket_size)
        if not n_buckets:
            return
        chunk_starts = range(0, self._size, bucket_size)
        step = max(1, bucket_size // _SPLITTER_SAMPLES)
        samples = [
            start + np.flatnonzero(mask[start : start + bucket_size])[::step]
            for start in chunk_starts
        ]
        samples = self.sort(np.concatenate(samples))
        splitters = samples[np.arange(1, n_buckets) * len(samples) // n_buckets]
        bucket_ids = np.full(self._size, n_buckets, np.min_scalar_type(n_buckets))
        for start in chunk_starts:
            positions = start + np.flatnonzero(mask[start : start + bucket_size])
            bucket_ids[positions] = self._splitters_before(positions, splitters)
        for bucket in range(n_buckets):
            if len(positions := np.flatnonzero(bucket_ids == bucket)):
                yield self.sort(positions)

    def sort(self, positions: np.ndarray) -> np.ndarray:
        """Return `positions`, which must be distinct, sorted in suffix order."""
        ordered, is_group_start = self._sort_by_period(positions)
        tied = np.flatnonzero(_tied_mask(is_group_start))
        # Quicksort all tied groups at once, comparing by the ranks of the sampled suffixes.
        while len(tied):
            members = ordered[tied]
            starts, sizes = get_group_extents(is_group_start[tied])
            pivot_idx = starts + (mix64(members[starts]) >> 1).astype(np.int64) % sizes
            pivots = np.repeat(members[pivot_idx], sizes)
            partition_keys = np.repeat(3 * starts, sizes) + np.sign(
                self._rank_gaps(members, pivots)
            )
            order = np.argsort(partition_keys, kind="stable")
            ordered[tied], is_group_start[tied] = members[order], mark_group_starts(
                partition_keys[order]
            )
            tied = tied[_tied_mask(is_group_start[tied])]
        return ordered

    def prefix_changes(self, positions: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the entries whose `length`-byte prefix differs from the previous one."""
        changed = np.zeros(len(positions), bool)
        for depth in range(0, length, 8):
            changed |= mark_group_starts(
                self._words[depth:][positions] & LOW_BYTE_MASKS[min(8, length - depth)]
            )
        return changed

    def _keys(self, positions: np.ndarray, depth: int = 0) -> np.ndarray:
        return self._words[depth:][positions].byteswap(inplace=True)

    def _sort_by_period(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first `COVER_PERIOD` bytes and mark the start of each equal-prefix group."""
        keys = self._keys(positions)
        order = np.argsort(keys)
        ordered = positions[order]
        is_group_start = mark_group_starts(keys[order])
        for depth in range(8, COVER_PERIOD, 8):
            keys = self._keys(ordered, depth)
            _refine_groups(ordered, is_group_start, keys >> 32, keys)
            _refine_groups(ordered, is_group_start, keys & 0xFFFFFFFF)
        return ordered, is_group_start

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, which only accesses sampled positions."""
        periods = np.arange(self._size // COVER_PERIOD + 3)
        sample = (COVER_PERIOD * periods[:, None] + DIFFERENCE_COVER).ravel()
        # Suffixes past the end of the text rank below all others, shortest first.
        ranks = np.arange(len(sample), dtype=np.int32)[::-1].copy()
        ordered, is_group_start = self._sort_by_period(sample[sample < self._size])
        members = _sample_index(ordered)
        sorted_idx = np.arange(len(sample) - len(members), len(sample), dtype=np.int32)
        stride = len(DIFFERENCE_COVER)
        while len(members):
            ranks[members] = np.maximum.accumulate(sorted_idx * is_group_start)
            tied = np.flatnonzero(_tied_mask(is_group_start))
            members = members[tied]
            is_group_start = is_group_start[tied]
            sorted_idx = sorted_idx[tied]
            lookahead_idx = np.minimum(members + stride, len(ranks) - 1)
            _refine_groups(
                members, is_group_start, ranks[lookahead_idx].astype(np.uint64)
            )
            stride *= 2
        return ranks

    def _rank_gaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return rank differences, negative where the left suffix sorts first.

        Assumes each pair of suffixes shares its first `COVER_PERIOD` bytes.
        """
        shifts = _SHIFTS[left & (COVER_PERIOD - 1), right & (COVER_PERIOD - 1)]
        left_ranks, right_ranks = (
            self._ranks[_sample_index(side + shifts)] for side in (left, right)
        )
        return left_ranks - right_ranks

    def _splitters_before(
        self, positions: np.ndarray, splitters: np.ndarray
    ) -> np.ndarray:
        """Count the sorted splitter suffixes that precede each suffix, using binary search."""
        keys = self._keys(positions)
        splitter_keys = self._keys(splitters)
        low = np.searchsorted(splitter_keys, keys, "left")
        high = np.searchsorted(splitter_keys, keys, "right")
        while len(unresolved := np.flatnonzero(low < high)):
            middle = (low[unresolved] + high[unresolved]) // 2
            left = splitters[middle]
            right = positions[unresolved]
            is_less = self._rank_gaps(left, right) < 0
            for depth in reversed(range(0, COVER_PERIOD, 8)):
                left_keys = self._keys(left, depth)
                right_keys = self._keys(right, depth)
                is_less = np.where(
                    left_keys == right_keys, is_less, left_keys < right_keys
                )
            low[unresolved[is_less]], high[unresolved[~is_less]] = (
                middle[is_less] + 1,
                middle[~is_less],
            )
        return low


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // COVER_PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions & (COVER_PERIOD - 1)]
    )


def _tied_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the entries in groups with more than one member."""
    return ~(is_group_start & np.roll(is_group_start, -1))


def _refine_groups(
    entries: np.ndarray,
    is_group_start: np.ndarray,
    keys: np.ndarray,
    *aligned: np.ndarray,
) -> None:
    """Sort and split groups in place by their 32-bit keys, reordering `aligned` arrays to match."""
    splits = mark_group_starts(keys) & ~is_group_start
    if not splits.any():
        return
    group_ids = np.cumsum(is_group_start)
    needs_split = np.zeros(group_ids[-1] + 1, bool)
    needs_split[group_ids[splits]] = True
    affected_idx = np.flatnonzero(needs_split[group_ids])
    composite_keys = (
        group_ids[affected_idx].astype(np.uint64) << 32 | keys[affected_idx]
    )
    order = np.argsort(composite_keys)
    is_group_start[affected_idx] = mark_group_starts(composite_keys[order])
    for column in (entries, *aligned):
        column[affected_idx] = column[affected_idx[order]]
