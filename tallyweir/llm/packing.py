"""Best-fit packing of documents into fixed-capacity training sequences.

Only documents longer than a sequence are split. Full-length pieces are already complete sequences
and skip packing. Shorter pieces are hash-partitioned into groups of bounded size, each with a
representative length distribution, and each group is packed in its own task using bin completion.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from tallyweir.llm import bin_completion
from tallyweir.llm.arrays import Ragged, ragged_arange, lengths_to_offsets
from tallyweir.llm.corpus import filter_valid_doc_ids, apply_per_group, sanitize_utf8
from tallyweir.llm.tokens import Vocabulary
from tallyweir.scaling.workspace import materialise_as_table

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PACKED_SCHEMA = f"{_PIECES_SCHEMA}, sequence_id long, offset long"


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 1024,
    group_pieces: int = 8192,
    patience: int = 5000,
) -> DataFrame:
    """Tokenise documents and pack all their tokens into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, 0-based `piece`, `start` within its document, `length`,
    `ids` (as little-endian unsigned 32-bit integers), `sequence_id` and `offset` in that sequence,
    contiguous from 0. When a document is split, only its first piece may be shorter than `capacity`.

    Each task packs about `group_pieces` pieces and stops searching for a better packing after
    `patience` dead ends. Both trade runtime for packing efficiency; every piece is always placed.

    A null or empty text yields one piece holding the end-of-document token. Rows with a null
    `doc_id` are dropped; rows with duplicate ids are each packed. Pieces of equal length are placed
    in `doc_id` order. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = _split_into_pieces(documents, vocabulary, capacity)
    # Each piece starts in its own sequence. Materialise to keep the ids stable across task retries.
    initial_placement = {
        "sequence_id": monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    pieces = materialise_as_table(pieces.withColumns(initial_placement))
    short_pieces = pieces.where(col("length") < capacity)
    n_groups = max(1, math.ceil(short_pieces.count() / group_pieces))
    partitioned = short_pieces.withColumn(
        "group", pmod(xxhash64("sequence_id"), lit(n_groups))
    )
    pack_fn = partial(_pack_group, capacity=capacity, patience=patience)
    packed = apply_per_group(partitioned, "group", pack_fn, _PACKED_SCHEMA)
    return packed.unionByName(pieces.where(col("length") == capacity))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Assemble pieces into one row per sequence: `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "binary(array_join(cast(parts.ids AS array<string>), '')) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _split_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    encode = vocabulary.encoder(documents.sparkSession)

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids in encode(batches):
            piece_counts = -(-token_ids.lengths // capacity)
            rows = np.repeat(np.arange(len(token_ids)), piece_counts)
            piece_indices = ragged_arange(piece_counts)
            ends = token_ids.lengths[rows] - capacity * (
                piece_counts[rows] - 1 - piece_indices
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": Ragged.of_lengths(
                        token_ids.values.astype("<u4"), ends - starts
                    ).to_binary(),
                }
            )

    texts = filter_valid_doc_ids(documents).select(
        "doc_id", sanitize_utf8().alias("text")
    )
    return texts.mapInArrow(tokenise_and_split, _PIECES_SCHEMA)


def _pack_group(pieces: pa.Table, capacity: int, patience: int) -> pa.Table:
    """Bin-pack a group, assigning each piece an offset and its bin's first `sequence_id`."""
    lengths = pieces["length"].to_numpy()
    bins = bin_completion.pack_bins(lengths.tolist(), capacity, patience)
    slot_lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    pieces_per_bin = np.fromiter(map(len, bins), np.int64)
    first_slots = np.repeat(lengths_to_offsets(pieces_per_bin)[:-1], pieces_per_bin)
    slot_to_piece = np.empty(len(slot_lengths), np.int64)
    # Break ties deterministically, even for duplicate rows, so task retries give the same placement.
    tie_breakers = [pieces[name].to_numpy() for name in ("sequence_id", "doc_id")]
    slot_to_piece[np.argsort(slot_lengths, kind="stable")] = np.lexsort(
        (*tie_breakers, lengths)
    )
    sequence_ids = np.empty_like(slot_lengths)
    offsets = np.empty_like(slot_lengths)
    slot_offsets = lengths_to_offsets(slot_lengths)
    sequence_ids[slot_to_piece] = pieces["sequence_id"].to_numpy()[
        slot_to_piece[first_slots]
    ]
    offsets[slot_to_piece] = slot_offsets[:-1] - slot_offsets[first_slots]
    base_table = pieces.drop_columns(["group", "sequence_id", "offset"])
    return base_table.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
