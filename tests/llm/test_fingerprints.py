"""Tests for locally consistent parsing and fingerprint similarity between edited texts."""

import pytest
from pyspark.sql.functions import expr, lit

from tallyweir.llm.fingerprints import fingerprint, estimate_similarity, phrases
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    make_edge_case_texts,
    make_prose,
)
from tests.support.by_hand import group_rows_by
from tests.support.data import collect_as_map, collect_rows

PASSAGE = make_prose(1, 400)


def compute_similarity_to_passage(spark, texts) -> list[float]:
    similarity = estimate_similarity(fingerprint("text"), fingerprint(lit(PASSAGE)))
    scores_df = documents(spark, enumerate(texts)).select("doc_id", similarity)
    return [score for _, score in sorted(scores_df.collect())]


def test_each_level_reconstructs_text_and_phrase_names_identify_content(spark):
    texts = [*make_edge_case_texts()[:-1], PASSAGE, PASSAGE[::-1]]
    phrase_rows = collect_rows(
        phrases(
            add_conflicting_columns(documents(spark, enumerate(texts))), min_bytes=1
        )
    )
    content_by_name = {}
    encoded_texts = [(text or "").encode() for text in texts]
    for (doc_id, _), level_rows in group_rows_by(
        phrase_rows, lambda row: (row["doc_id"], row["level"])
    ).items():
        parts = [
            encoded_texts[doc_id][row["start"] :][: row["length"]] for row in level_rows
        ]
        assert b"".join(parts) == encoded_texts[doc_id]
        for row, part in zip(level_rows, parts):
            assert content_by_name.setdefault(row["name"], part) == part
    root_doc_ids = [
        row["doc_id"]
        for row in phrase_rows
        if row["length"] == len(encoded_texts[row["doc_id"]])
    ]
    assert sorted(root_doc_ids) == [doc_id for doc_id, text in enumerate(texts) if text]
    assert max(row["level"] for row in phrase_rows) <= 12


def test_phrases_are_shift_invariant_except_at_boundaries(spark):
    texts = [
        PASSAGE,
        *(f"{make_prose(n, 50)[:n]}{PASSAGE}{make_prose(n, n)}" for n in range(2, 22)),
    ]
    phrase_rows = collect_rows(phrases(documents(spark, enumerate(texts)), min_bytes=1))
    phrases_by_doc = group_rows_by(phrase_rows, lambda row: row["doc_id"])
    for doc_id in range(1, len(texts)):
        offset = texts[doc_id].encode().rindex(PASSAGE.encode())
        aligned = {
            (row["start"] - offset, row["name"]) for row in phrases_by_doc[doc_id]
        }
        unmatched = [
            row
            for row in phrases_by_doc[0]
            if (row["start"], row["name"]) not in aligned
        ]
        assert (
            max(map(len, group_rows_by(unmatched, lambda row: row["level"]).values()))
            <= 8
        )


def test_similarity_approximates_jaccard_index_of_phrases(spark):
    texts = [
        PASSAGE,
        f"!{PASSAGE}",
        f"{make_prose(1, 200)} {make_prose(2, 200)}",
        make_prose(3, 400),
        None,
    ]
    phrase_rows = collect_rows(phrases(documents(spark, enumerate(texts))))
    name_sets = [
        {row["name"] for row in phrase_rows if row["doc_id"] == n}
        for n in range(len(texts))
    ]
    expected = [
        len(names & name_sets[0]) / len(names | name_sets[0]) for names in name_sets
    ]
    identical, shifted, half_shared, unrelated, null = actual = (
        compute_similarity_to_passage(spark, texts)
    )
    assert actual == pytest.approx(expected, abs=0.12)
    assert (
        identical == 1
        and shifted > 0.9
        and 0.2 < half_shared < 0.5
        and unrelated < 0.05
        and null == 0
    )


def test_fingerprints_match_iff_texts_are_equal(spark):
    texts = [
        *make_edge_case_texts(),
        *reversed(make_edge_case_texts()),
        "y",
        "a" * 2999,
    ]
    df = documents(spark, enumerate(texts)).withColumn("print", fingerprint("text"))
    fingerprints = collect_as_map(df, "doc_id", "print")
    pairs = {(text or "", fingerprints[doc_id]) for doc_id, text in enumerate(texts)}
    assert (
        len(pairs)
        == len(set(fingerprints.values()))
        == len({text or "" for text in texts})
    )
    self_similarity_df = df.select(
        estimate_similarity("print", expr("if(text IS NULL, NULL, print)"))
    )
    assert {row[0] for row in self_similarity_df.collect()} == {1}


def test_empty_input(spark):
    assert (
        not compute_similarity_to_passage(spark, [])
        and phrases(documents(spark, [])).isEmpty()
    )
