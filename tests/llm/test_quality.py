"""Tests for the quality classifier against a reference formula and on held-out documents."""

import statistics
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyweir.llm import quality, queries
from tallyweir.llm.quality import QualityModel
from tests.llm.support import (
    add_conflicting_columns,
    documents,
    get_held_out_predictions,
    labels,
    make_edge_case_texts,
    make_prose,
    words,
)
from tests.support.data import collect_rows


def junk(seed: int) -> str:
    """Generate synthetic spam: all-caps text, a link list, or a single repeated word."""
    tokens = words(seed, 40 + seed % 50)
    return ["!! ".join(tokens).upper(), " | ".join(tokens), " ".join(tokens[:1] * 60)][
        seed % 3
    ]


TEXTS = [junk(n) if n % 4 == 0 else make_prose(n, 20 + n) for n in range(160)]
LABELS = [int(n % 4 != 0) for n in range(160)]


@pytest.fixture(scope="module")
def model(spark):
    invalid_labels = [(None, 1), (900, None), (901, 0), (901, 1), (902, 7), (903, 1)]
    unlabelled_docs = [(None, "a"), (900, "b"), (901, "c"), (902, "d")]
    docs_df = add_conflicting_columns(
        documents(spark, [*enumerate(TEXTS), *unlabelled_docs])
    ).repartition(3)
    labels_df = labels(spark, [*enumerate(LABELS), *enumerate(LABELS), *invalid_labels])
    return QualityModel.fit(docs_df, labels_df, pooling=0.3, ridge=0.1)


def score_texts(spark, model, texts) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score())
    return [score for _, score in sorted(scored_df.collect())]


def test_scores_match_reference_formula(spark, model):
    features = quality.statistics(pa.array(TEXTS))
    targets = np.array(LABELS)
    unseen_texts = [f"{make_prose(n, 80)} {junk(n)[: 3 * n]}" for n in range(90)]
    log_densities = []
    for class_features in (features[targets == 0], features[targets == 1]):
        pooled = 0.7 * np.cov(class_features.T, bias=True) + 0.3 * np.cov(
            features.T, bias=True
        )
        covariance = 0.9 * pooled + np.diag(0.1 * pooled.diagonal() + 1e-4)
        centred = quality.statistics(pa.array(unseen_texts)) - class_features.mean(
            axis=0
        )
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_densities.append(
            np.log(len(class_features) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    expected = np.exp(log_densities[1] - np.logaddexp(*log_densities))
    assert ((expected > 0.05) & (expected < 0.95)).any()
    assert score_texts(spark, model, unseen_texts) == pytest.approx(expected, abs=1e-6)


def test_statistics_are_independent_of_batching():
    texts = [text or "" for text in make_edge_case_texts()] + ["x x", "x", "12 | 3"]
    unbatched = np.concatenate([quality.statistics(pa.array([text])) for text in texts])
    assert np.isfinite(unbatched).all() and np.allclose(
        quality.statistics(pa.array(texts)), unbatched
    )


def test_scores_edge_case_texts_without_truncation(spark, model):
    scores = score_texts(
        spark, model, [*make_edge_case_texts(), make_prose(1, 2000) + junk(0) * 200]
    )
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[-1] < 0.5
    )


def test_keep_good_filters_rows_and_preserves_columns(spark, model):
    docs_df = add_conflicting_columns(
        documents(
            spark, [(1, junk(500)), (2, make_prose(500, 90)), (2, make_prose(500, 90))]
        )
    )
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [2, 2]
    assert model.keep_good(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(("known", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, known, expected):
    fitted_model = QualityModel.fit(
        documents(spark, [(n, "a") for n, _ in known]), labels(spark, known)
    )
    assert score_texts(spark, fitted_model, [None, junk(1)]) == pytest.approx(
        [expected] * 2
    )


def test_query_is_accurate_on_held_out_documents(spark, large_sample):
    rows = collect_rows(queries.quality_scores(spark, large_sample.folder))
    assert len(rows) == len(large_sample.rows("documents"))
    assert all(
        r["held_out"] == (zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1) for r in rows
    )
    assert all(row["predicted"] == (row["score"] >= 0.5) for row in rows)
    predictions = get_held_out_predictions(large_sample, rows, "quality")
    for label, min_recall in [(1, 0.99), (0, 0.95)]:
        assert (
            statistics.mean(
                predicted == actual
                for predicted, actual in predictions
                if actual == label
            )
            >= min_recall
        )
