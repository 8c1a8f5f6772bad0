"""Text fingerprints based on locally consistent parsing.

A text's bytes are grouped into short phrases, each phrase is hashed, and the hashes are grouped
recursively until one remains. Phrase boundaries are chosen by deterministic coin tossing (Cole and
Vishkin, 1986; Sahinalp and Vishkin, 1994) over a few neighbouring symbols. Equal substrings
therefore share all phrases except a few at their edges, regardless of their position.

A fingerprint is a fixed-size MinHash sketch of a text's phrase hashes. All operations are row-wise
and need no shuffle, so duplicate rows give duplicate results and empty input gives empty output.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tallyweir.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mark_group_starts,
    ragged_arange,
    get_group_extents,
    mix64,
    iter_chunk_slices,
)
from tallyweir.llm.corpus import apply_text_udf, sanitize_utf8

SKETCH_SLOTS = 128
MIN_PHRASE_BYTES = 8

# Four rounds reduce 64-bit hashes to 128, 14, 8 and then 6 labels, keeping phrases under 16 symbols.
_COIN_TOSS_ROUNDS = 4
_POSITION_WEIGHTS = mix64(np.arange(16)) | 1
_EMPTY_SLOT = 0xFFFF


class _ParseLevel(NamedTuple):
    """One parse tree level: phrase hashes per text, and their offsets in the concatenated bytes."""

    names: Ragged
    starts: np.ndarray


def fingerprint(text: Column | str, min_bytes: int = MIN_PHRASE_BYTES) -> Column:
    """Compute a 256-byte MinHash sketch of the whole text and its phrases of at least `min_bytes`.

    Equal texts have equal fingerprints. Null is treated as empty text, which leaves all slots empty.
    """

    def compute_sketch(texts: pa.Array) -> pa.Array:
        text_bytes = Ragged.of_bytes(texts)
        min_hashes = np.full(len(text_bytes) * SKETCH_SLOTS, np.iinfo(np.uint64).max)
        for level in _parse_levels(text_bytes):
            phrase_hashes = level.names.select(
                _find_significant_phrases(level, text_bytes, min_bytes)
            )
            hashes = mix64(phrase_hashes.values)
            slots = phrase_hashes.rows * SKETCH_SLOTS + (hashes % SKETCH_SLOTS).astype(
                np.int64
            )
            np.minimum.at(min_hashes, slots, hashes)
        slot_values = np.where(
            min_hashes == np.iinfo(np.uint64).max,
            _EMPTY_SLOT,
            mix64(min_hashes) % _EMPTY_SLOT,
        )
        return Ragged.of_matrix(
            slot_values.astype("<u2").reshape(-1, SKETCH_SLOTS)
        ).to_binary()

    return apply_text_udf(compute_sketch, "binary", text)


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    Two empty texts have similarity 1. A null fingerprint is treated as that of an empty text.
    """

    def decode_slots(sketches: pa.Array) -> np.ndarray:
        sketches = sketches.fill_null(b"\xff" * 2 * SKETCH_SLOTS)
        return Ragged.of_bytes(sketches, np.uint16).values.reshape(-1, SKETCH_SLOTS)

    def compare_sketches(left_sketches: pa.Array, right_sketches: pa.Array) -> pa.Array:
        left_slots = decode_slots(left_sketches)
        right_slots = decode_slots(right_sketches)
        n_filled = ((left_slots != _EMPTY_SLOT) | (right_slots != _EMPTY_SLOT)).sum(
            axis=1
        )
        return pa.array(
            1 - (left_slots != right_slots).sum(axis=1) / np.maximum(n_filled, 1)
        )

    return arrow_udf(compare_sketches, "double")(left, right)


def phrases(documents: DataFrame, min_bytes: int = MIN_PHRASE_BYTES) -> DataFrame:
    """Return one row per phrase: `doc_id`, 1-based `level`, byte `start`, `length` and `name`.

    Includes phrases of at least `min_bytes` and each whole text. `name` is the phrase hash: equal
    hashes mean equal bytes, so joining on it finds shared substrings. Null or empty texts produce
    no rows, and other columns are ignored.
    """

    def extract_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            text_bytes = Ragged.of_bytes(chunk["text"])
            is_active = np.ones(len(chunk), bool)
            for level_number, level in enumerate(_parse_levels(text_bytes), 1):
                indices = _find_significant_phrases(level, text_bytes, min_bytes)
                indices = indices[is_active[level.names.row_at(indices)]]
                rows, is_active = level.names.row_at(indices), level.names.lengths > 1
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(rows),
                        "level": np.full(len(rows), level_number, np.int32),
                        "start": level.starts[indices] - text_bytes.offsets[rows],
                        "length": np.diff(level.starts, append=len(text_bytes.values))[
                            indices
                        ],
                        "name": level.names.values[indices].view(np.int64),
                    }
                )

    texts = documents.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    schema = "doc_id long, level int, start long, length long, name long"
    return texts.mapInArrow(extract_phrases, schema)


def _parse_levels(text_bytes: Ragged) -> Iterator[_ParseLevel]:
    """Yield parse levels bottom-up. A text reduced to one phrase keeps its hash in later levels."""
    level = _ParseLevel(
        text_bytes.with_values(text_bytes.values.astype(np.uint64)),
        np.arange(len(text_bytes.values)),
    )
    while True:
        level = _hash_phrases(_collapse_runs(level))
        yield level
        if level.names.lengths.max() <= 1:
            return


def _collapse_runs(level: _ParseLevel) -> _ParseLevel:
    """Collapse each run of a repeated symbol into one symbol, so adjacent symbols always differ."""
    run_starts, run_lengths = get_group_extents(
        mark_group_starts(level.names.values) | level.names.firsts
    )
    symbols = level.names.select(run_starts)
    repeated = np.flatnonzero(run_lengths > 1)
    symbols.values[repeated] = mix64(
        symbols.values[repeated]
        + run_lengths[repeated].astype(np.uint64) * GOLDEN_RATIO_64
    )
    return _ParseLevel(symbols, level.starts[run_starts])


def _hash_phrases(level: _ParseLevel) -> _ParseLevel:
    phrase_starts, sizes = get_group_extents(_find_landmarks(level.names))
    weighted = level.names.values * _POSITION_WEIGHTS.take(
        ragged_arange(sizes), mode="wrap"
    )
    sums = np.diff(np.cumsum(weighted)[phrase_starts + sizes - 1], prepend=np.uint64(0))
    first_symbols = level.names.select(phrase_starts)
    hashes = np.where(
        sizes > 1, mix64(sums + sizes.astype(np.uint64)), first_symbols.values
    )
    return _ParseLevel(first_symbols.with_values(hashes), level.starts[phrase_starts])


def _find_landmarks(symbols: Ragged) -> np.ndarray:
    """Return a mask of phrase starts: each text's first symbol and interior local label maxima.

    Each coin-tossing round replaces a label with the index and value of the lowest bit in which it
    differs from its left neighbour. Adjacent labels remain distinct after every round.
    """
    labels = symbols.values
    is_text_start = symbols.firsts
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = (labels ^ np.roll(labels, 1)) | is_text_start
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    return is_text_start | (is_local_max & ~np.roll(is_text_start, -1))


def _find_significant_phrases(
    level: _ParseLevel, text_bytes: Ragged, min_bytes: int
) -> np.ndarray:
    """Return the indices of phrases that span at least `min_bytes` or a whole text."""
    is_text_start = level.names.firsts
    is_long_enough = np.diff(level.starts, append=len(text_bytes.values)) >= min_bytes
    return np.flatnonzero(is_long_enough | (is_text_start & np.roll(is_text_start, -1)))
