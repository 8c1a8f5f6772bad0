"""Tests for suffix sorting and repeated passage removal against brute-force references."""

import hashlib
from itertools import groupby
from random import Random
from string import ascii_letters

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyweir.llm import queries
from tallyweir.llm.repeated_passages import PartitionSizes, remove_repeated_passages
from tallyweir.llm.suffix_array import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    make_edge_case_texts,
    make_prose,
)
from tests.support.data import assert_same_rows, collect_as_map

BYTE_FRAGMENTS = [b"\0", b"a", b"\xff", b"\0" * 45, b"ab" * 40, b"abc" * 33]
TINY_SIZES = PartitionSizes(
    block_bytes=20_000, shard_bytes=10_000, bucket_suffixes=500, documents_per_salt=2
)


def brute_force_repeated_passages(rows, window_size: int = 50) -> list[dict]:
    seen, expected = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        removed_positions = {
            pos + offset
            for pos, w in enumerate(windows)
            if w in seen
            for offset in range(window_size)
        }
        seen.update(windows)
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(data)), removed_positions.__contains__
            )
            if is_removed
        ]
        kept_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed_positions
        )
        expected.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(data),
                "removed": [{"start": run[0], "end": run[-1] + 1} for run in runs],
                "kept": kept_bytes,
                "n_removed": len(removed_positions),
                "n_spans": len(runs),
                "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
            }
        )
    return expected


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(max_examples=120, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=12),
    st.sampled_from([16, 100, 10_000]),
)
def test_concatenated_buckets_equal_suffix_array(fragments, bucket_size):
    text = b"".join(fragments)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.ones(len(text), bool), bucket_size
    )
    actual = [position for bucket in buckets for position in bucket]
    assert actual == sorted(range(len(text)), key=lambda position: text[position:])


def test_bucket_size_is_bounded_when_suffixes_share_a_prefix():
    text = np.full(40_000, ord("a"), np.uint8)
    sizes = [len(bucket) for bucket in SuffixSorter(text).buckets(text > 0, 1000)]
    assert sum(sizes) == len(text) and max(sizes) < 2000


@pytest.mark.parametrize(
    ("size", "sizes"),
    [(50, PartitionSizes()), (50, TINY_SIZES), (7, TINY_SIZES), (90, TINY_SIZES)],
)
def test_matches_brute_force(spark, size, sizes):
    rng, passage = Random(1), make_prose(1, 60)
    texts = [
        *make_edge_case_texts(),
        "a" * 70,
        "ab " * 30,
        make_prose(999, 30_000)[5000:9000],
    ]
    texts += [passage, passage, ascii_letters, ascii_letters[:50], ascii_letters[:49]]
    texts += [
        f"{make_prose(n, 9)} {passage[rng.randrange(99) :]} {make_prose(-n, 9)}"
        for n in range(40)
    ]
    rows = list(zip(rng.sample(range(-50, 2**60), len(texts)), texts))
    result = remove_repeated_passages(documents(spark, rows), size, sizes=sizes)
    assert_same_rows(result, brute_force_repeated_passages(rows, size))


def test_ignores_matches_spanning_documents_or_within_one_document(spark):
    left, right = "l" * 30, "r" * 30
    rows = [
        (1, f"one {left}"),
        (2, f"{right} two"),
        (3, left + right),
        (4, make_prose(4, 20) * 2),
    ]
    assert (
        remove_repeated_passages(documents(spark, rows))
        .where("size(removed) > 0")
        .isEmpty()
    )


def test_whole_characters_option_preserves_valid_utf8(spark):
    shared = "x" * 50
    docs_df = documents(spark, [(1, f"á{shared}é"), (2, f"<š{shared}è>")])
    kept_by_id = collect_as_map(
        remove_repeated_passages(docs_df, whole_characters=True), "doc_id", "kept"
    )
    assert kept_by_id[2] == b"<>"


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    docs_df = add_conflicting_columns(
        documents(spark, [(None, "lost"), (1, "a"), (1, "b"), (1, "b"), (2, None)])
    )
    result = remove_repeated_passages(docs_df.withColumn("kept", docs_df.doc_id))
    assert result.columns == [
        "doc_id",
        "n_bytes",
        "removed",
        "kept",
        *docs_df.columns[2:],
    ]
    actual = sorted((row.doc_id, row.kept, row.block) for row in result.collect())
    assert actual == [(1, b"b", "extra"), (2, b"", "extra")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_brute_force_on_sample_documents(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in sample.rows("documents")]
    assert_same_rows(
        queries.repeated_passages(spark, sample.folder),
        brute_force_repeated_passages(rows),
    )
