"""Tests for bin completion against exhaustive search, and sequence packing against token IDs."""

from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pytest

from tallyweir.llm import bin_completion, queries
from tallyweir.llm.packing import pack_documents, assemble_sequences
from tests.llm.support import (
    checksum,
    add_conflicting_columns,
    documents,
    make_edge_case_texts,
    make_prose,
    token_ids,
)
from tests.support.by_hand import group_rows_by
from tests.support.data import collect_rows


@cache
def fewest_bins(left: tuple[int, ...], capacity: int, room: int = 0) -> int:
    if not left:
        return 0
    bin_counts = [1 + fewest_bins(left[1:], capacity, capacity - left[0])]
    for i, length in enumerate(left):
        if length <= room:
            bin_counts.append(
                fewest_bins(left[:i] + left[i + 1 :], capacity, room - length)
            )
    return min(bin_counts)


def assert_gapless(pieces: list[dict], capacity: int) -> None:
    for sequence_pieces in group_rows_by(
        pieces, lambda piece: piece["sequence_id"]
    ).values():
        next_offset = 0
        for piece in sorted(sequence_pieces, key=lambda piece: piece["offset"]):
            assert piece["offset"] == next_offset
            next_offset += piece["length"]
        assert next_offset <= capacity


def test_small_cases_are_solved_optimally():
    rng, num_improved = Random(4), 0
    for _ in range(400):
        capacity = rng.choice([10, 23, 60])
        low, high = rng.choice([(1, capacity), (capacity // 5, capacity // 2)])
        lengths = sorted(rng.randint(low, high) for _ in range(rng.randrange(11)))
        bins = bin_completion.pack_bins(lengths, capacity, patience=10**6)
        assert sorted(sum(bins, ())) == lengths and all(
            sum(bin_items) <= capacity for bin_items in bins
        )
        assert bin_completion.bin_count_lower_bound(lengths, capacity) <= len(bins)
        assert len(bins) == fewest_bins(tuple(lengths), capacity)
        num_improved += len(bins) < len(
            bin_completion.best_fit_decreasing(lengths, capacity)
        )
    assert num_improved


@pytest.mark.parametrize("patience", [0, 50])
def test_low_search_budget_packs_all_items_no_worse_than_best_fit(patience):
    lengths = Random(5).choices(range(200, 500), k=600)
    bins = bin_completion.pack_bins(lengths, 1024, patience)
    assert Counter(sum(bins, ())) == Counter(lengths) and max(map(sum, bins)) <= 1024
    assert len(bins) <= len(bin_completion.best_fit_decreasing(lengths, 1024))


def test_every_token_is_packed_exactly_once(spark):
    texts = [
        *make_edge_case_texts(),
        " a" * 63,
        " a" * 64,
        *(make_prose(n, n % 25) for n in range(200)),
    ]
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(texts), (None, "lost")])
    )
    packed_df = pack_documents(
        docs_df, queries.load_vocabulary(), capacity=64, group_pieces=50
    )
    pieces = sorted(collect_rows(packed_df), key=lambda piece: piece["piece"])
    assert_gapless(pieces, 64)
    ids_by_sequence = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    pieces_by_doc = group_rows_by(pieces, lambda piece: piece["doc_id"])
    assert sorted(pieces_by_doc) == list(range(len(texts)))
    for doc_id, doc_pieces in pieces_by_doc.items():
        ids = []
        for piece_index, piece in enumerate(doc_pieces):
            assert (piece["piece"], piece["start"]) == (piece_index, len(ids))
            assert piece["length"] == 64 or piece_index == 0
            sequence = np.frombuffer(ids_by_sequence[piece["sequence_id"]], "<u4")
            ids += sequence[piece["offset"] :][: piece["length"]].tolist()
        assert ids == token_ids(texts[doc_id])


def test_packs_each_duplicate_row_and_handles_empty_input(spark):
    packed_df = pack_documents(
        documents(spark, [(1, "a")] * 2), queries.load_vocabulary()
    )
    assert sorted(row.offset for row in packed_df.collect()) == [0, 2]
    assert pack_documents(documents(spark, []), queries.load_vocabulary()).isEmpty()


def test_query_packs_sample_documents_near_optimally(spark, sample):
    pieces = collect_rows(queries.packed_pieces(spark, sample.folder))
    ids_by_doc = {
        row["doc_id"]: token_ids(row["text"]) for row in sample.rows("documents")
    }
    lengths = [piece["length"] for piece in pieces]
    assert_gapless(pieces, 1024)
    assert sum(lengths) == sum(map(len, ids_by_doc.values()))
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == checksum(expected_ids)
    sequence_ids = {piece["sequence_id"] for piece in pieces}
    assert len(sequence_ids) <= bin_completion.bin_count_lower_bound(lengths, 1024) + 2
