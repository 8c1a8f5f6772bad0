"""Vectorised NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in chunks of about this size, so that temporary arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length rows: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split `values` into consecutive rows of the given lengths."""
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Ragged":
        """Build a ragged array from the equal-length rows of a 2D array."""
        return cls(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """View a string or binary column as rows of `dtype` values. Nulls become empty rows."""
        column = to_contiguous_array(column.cast(pa.large_binary()).fill_null(b""))
        if not len(column):
            return cls(np.empty(0, dtype), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from a numeric list column. Nulls become empty rows."""
        column = to_contiguous_array(column)
        values = column.flatten().to_numpy(zero_copy_only=False)
        return cls.of_lengths(values, column.value_lengths().fill_null(0).to_numpy())

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def firsts(self) -> np.ndarray:
        """A boolean mask of the first value in each row."""
        is_row_start = np.zeros(len(self.values) + 1, bool)
        is_row_start[self.offsets] = True
        return is_row_start[:-1]

    def row_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given indices into `values`."""
        return np.searchsorted(self.offsets, indices, "right") - 1

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def select(self, indices: np.ndarray) -> "Ragged":
        """Keep only the values at the given ascending indices, preserving all rows."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, ufunc: np.ufunc, dtype: type | None = None) -> np.ndarray:
        """Reduce each row with `ufunc`, returning 0 for empty rows."""
        non_empty = self.lengths > 0
        result = np.zeros(len(self), dtype or self.values.dtype)
        result[non_empty] = ufunc.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return result

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values in each row."""
        return self.tally()[0]

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return the sorted distinct values of each row and their counts within that row."""
        sorted_rows = self.with_values(self.values.copy())
        for row in sorted_rows:
            row.sort()
        starts, counts = get_group_extents(
            mark_group_starts(sorted_rows.values) | self.firsts
        )
        return sorted_rows.select(starts), counts

    def runs(self) -> tuple["Ragged", np.ndarray]:
        """Find maximal runs of true values; return their starts in `values` by row, and lengths."""
        continues_run = self.values & ~self.firsts
        continues_run[1:] &= self.values[:-1]
        starts = np.flatnonzero(self.values & ~continues_run)
        last_indices = np.flatnonzero(self.values & ~np.roll(continues_run, -1))
        return (
            Ragged(starts, np.searchsorted(starts, self.offsets)),
            last_indices - starts + 1,
        )

    def to_lists(self, values: pa.Array | None = None) -> pa.Array:
        """Convert to an Arrow list column, optionally substituting `values` element for element."""
        values = pa.array(self.values) if values is None else values
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary column holding each row's bytes."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining its chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_arange(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(length)` for each length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each range."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first entry and those that differ from the previous in any column."""
    is_group_start = np.zeros(len(columns[0]), bool)
    is_group_start[:1] = True
    for column in columns:
        is_group_start[1:] |= column[1:] != column[:-1]
    return is_group_start


def get_group_extents(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and sizes of consecutive groups, given a group-start mask."""
    starts = np.flatnonzero(is_group_start)
    return starts, np.diff(starts, append=len(is_group_start))


def iter_chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices of about `chunk_bytes` each, never splitting a text."""
    starts = lengths_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)))[:-1]
    boundaries = [
        *np.flatnonzero(mark_group_starts(starts // chunk_bytes)).tolist(),
        len(texts),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of `data`.

    The input is zero-padded, and `beyond` extra offsets past its end are included.
    """
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit content hash for each non-empty span of `data`."""
    words = sliding_uint64(data.view(np.uint8))
    starts = starts * data.itemsize
    lengths = lengths * data.itemsize
    heads = words[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * _MIX_MULTIPLIER_1)
    long_spans = np.flatnonzero(lengths > 8)
    tail_word_counts = (lengths[long_spans] - 1) >> 3
    span_ids = np.repeat(long_spans, tail_word_counts)
    byte_offsets = 8 * ragged_arange(tail_word_counts) + 8
    tails = (
        words[starts[span_ids] + byte_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    tails = mix64(tails + byte_offsets.astype(np.uint64) * _MIX_MULTIPLIER_2)
    np.add.at(hashes, span_ids, tails)
    return hashes
