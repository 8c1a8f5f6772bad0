"""Tests for the CRF against brute-force enumeration, and for the tagger on held-out texts."""

import zlib
from itertools import product

import numpy as np
import pytest

from tallyweir.llm import queries
from tallyweir.llm.arrays import Ragged
from tallyweir.llm.crf import ForwardBackward
from tallyweir.llm.toxicity import ToxicityTagger, infer_spans_from_document_labels
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    get_held_out_predictions,
    labels,
    make_edge_case_texts,
    make_prose,
)
from tests.support.data import collect_rows

# Synthetic stand-ins for toxic phrases.
INSULTS = ["grumple snork", "blarg", "snork blarg grumple"]


def insulting(seed: int) -> tuple[str, list[dict]]:
    prefix = f"🙂 {make_prose(seed, 5 + seed % 40)} "
    insult = INSULTS[seed % 3]
    span = {"start": len(prefix), "end": len(prefix + insult)}
    return f"{prefix}{insult}, {make_prose(seed + 5000, 20)}", [span]


def tag_texts(spark, tagger, texts) -> list[dict]:
    tagged_df = documents(spark, enumerate(texts)).select(
        "doc_id", tagger.tag().alias("tags")
    )
    return collect_rows(tagged_df.orderBy("doc_id").select("tags.*"))


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        (n, *insulting(n)) if n % 4 == 0 else (n, make_prose(n, 50), [])
        for n in range(200)
    ]
    invalid_spans = [
        None,
        {"start": None, "end": 3},
        {"start": 5, "end": 2},
        {"start": 90, "end": 99},
    ]
    rows += [
        (None, *insulting(1)),
        (900, None, None),
        (901, make_prose(1, 5), invalid_spans),
        rows[1],
    ]
    schema = "doc_id long, text string, spans array<struct<start: int, end: int>>"
    annotated_df = add_conflicting_columns(spark.createDataFrame(rows, schema))
    return ToxicityTagger.fit(annotated_df, snippets_per_kind=200)


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_forward_backward_matches_brute_force(coupling):
    emissions = Ragged.of_lengths(
        np.random.default_rng(1).normal(0, 4, 19), [1, 0, 7, 2, 9]
    )
    chain = ForwardBackward(emissions, coupling)
    actual = chain.marginals(), chain.pair_marginals(), chain.log_partition_terms()
    for scores, marginals, pair_marginals, log_terms in zip(
        emissions, *map(emissions.with_values, actual)
    ):
        tag_sequences = np.array(list(product([0, 1], repeat=len(scores))))
        adjacent_pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
        weights = np.exp(tag_sequences @ scores + coupling * adjacent_pairs.sum(axis=1))
        assert log_terms.sum() == pytest.approx(np.log(weights.sum()))
        assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
        assert pair_marginals[1:] == pytest.approx(
            weights @ adjacent_pairs / weights.sum()
        )


def test_forward_backward_is_numerically_stable_with_long_extreme_input():
    emissions = Ragged.of_lengths(np.tile([900.0, 900.0, -900.0], 100_000), [300_000])
    assert np.allclose(
        ForwardBackward(emissions, 5.0).marginals(), emissions.values > 0
    )


def test_detects_spans_at_correct_offsets(spark, tagger):
    texts, spans = zip(*map(insulting, range(1000, 1006)))
    results = tag_texts(spark, tagger, [*texts, texts[0].upper()])
    assert [row["spans"] for row in results] == [*spans, spans[0]]
    assert all(row["score"] > 0.5 for row in results)


def test_edge_case_texts_are_non_toxic_and_long_text_is_not_truncated(spark, tagger):
    *clean_rows, toxic_row = tag_texts(
        spark,
        tagger,
        [*make_edge_case_texts(), f"{make_edge_case_texts()[-1]} {INSULTS[2]}"],
    )
    assert all(0 <= row["score"] < 0.3 and not row["spans"] for row in clean_rows)
    assert clean_rows[0]["score"] == clean_rows[1]["score"] == 0
    assert (
        toxic_row["score"] >= 0.3
        and toxic_row["spans"][0]["start"] == len(make_edge_case_texts()[-1]) + 1
    )


def test_infers_spans_from_document_labels_ignoring_duplicates(spark):
    cases = [
        insulting(n) if n % 5 == 0 else (make_prose(n, 40), []) for n in range(300)
    ]
    cases += [cases[0]] * 100
    docs_df = add_conflicting_columns(
        documents(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    labels_df = labels(spark, [(n, len(spans)) for n, (_, spans) in enumerate(cases)])
    annotated_rows = collect_rows(infer_spans_from_document_labels(docs_df, labels_df))
    assert 280 < len(annotated_rows) <= 300
    assert all(row["spans"] == cases[row["doc_id"]][1] for row in annotated_rows)


@pytest.mark.parametrize("known", [[], [(1, 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, known):
    docs_df = documents(spark, [(doc_id, make_prose(1, 9)) for doc_id, _ in known])
    fitted_tagger = ToxicityTagger.fit(
        infer_spans_from_document_labels(docs_df, labels(spark, known))
    )
    (result,) = tag_texts(spark, fitted_tagger, [insulting(1)[0]])
    assert result["score"] < 0.3 and not result["spans"]


def test_query_is_accurate_on_held_out_documents(spark, large_sample):
    rows = collect_rows(queries.toxicity_scores(spark, large_sample.folder))
    assert len(rows) == len(large_sample.rows("documents"))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 4 == 2) for r in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows)
    predictions = get_held_out_predictions(large_sample, rows, "toxic")
    assert 2 * sum(map(all, predictions)) / sum(map(sum, predictions)) >= 0.9
