"""Document quality classification using regularised quadratic discriminant analysis.

Based on Friedman, "Regularized Discriminant Analysis", 1989. Each text is reduced to a few
language-independent features, transformed to be roughly normal. Each class is modelled as a
Gaussian whose covariance is shrunk towards the overall covariance and then towards a diagonal.
Fitting needs only sums of products, so it uses every labelled row and collects just two small
matrices to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tallyweir.llm import characters
from tallyweir.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mark_group_starts,
    iter_chunk_slices,
)
from tallyweir.llm.characters import CodePoints
from tallyweir.llm.corpus import (
    filter_valid_doc_ids,
    clean_labels,
    apply_text_udf,
    sanitize_utf8,
)
from tallyweir.llm.optimise import sigmoid

FEATURE_NAMES = (
    "words",
    "word_length",
    "word_length_spread",
    "capitals",
    "digits",
    "punctuation",
    "symbols",
    "line_ends",
    "short_words",
    "words_without_letters",
    "stutters",
    "repeated_word_pairs",
)

# Features of short texts are noisy, so smooth every text with this many pseudo-words of typical prose.
_PRIOR_WORDS = 8
_PRIOR_WORD_LENGTH = 5
_PRIOR_LENGTH_VARIANCE = 9
_PRIOR_SHORT_SHARE = 0.35
_VARIANCE_FLOOR = 1e-4


def statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURE_NAMES` per text: log sizes and arcsine square roots of ratios."""
    code_points = CodePoints(texts)
    char_classes = code_points.classes
    words = code_points.words(characters.SYMBOL)
    hashes = words.hashes

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return hashes.with_values(word_values).reduce(np.add, np.float64)

    n_words = hashes.lengths + _PRIOR_WORDS
    n_characters = char_classes.lengths + _PRIOR_WORDS * (_PRIOR_WORD_LENGTH + 1)
    mean_length = (
        sum_per_text(words.lengths) + _PRIOR_WORDS * _PRIOR_WORD_LENGTH
    ) / n_words
    sum_of_squares = sum_per_text(
        (words.lengths - np.repeat(mean_length, hashes.lengths)) ** 2
    )
    variance = (sum_of_squares + _PRIOR_WORDS * _PRIOR_LENGTH_VARIANCE) / n_words
    counted_classes = [
        characters.UPPER,
        characters.DIGIT,
        characters.PUNCTUATION,
        characters.SYMBOL,
    ]
    char_ratios = [
        char_classes.with_values(char_classes.values == char_class).reduce(
            np.add, np.int32
        )
        / n_characters
        for char_class in (*counted_classes, characters.LINE_END)
    ]
    has_previous = ~hashes.firsts
    bigrams = hashes.with_values(
        hashes.values + GOLDEN_RATIO_64 * np.roll(hashes.values, 1) * has_previous
    )
    word_counts = [
        sum_per_text(words.lengths <= 3) + _PRIOR_WORDS * _PRIOR_SHORT_SHARE,
        sum_per_text(
            np.minimum.reduceat(char_classes.values, words.starts) > characters.UPPER
        ),
        sum_per_text(~mark_group_starts(hashes.values) & has_previous),
        hashes.lengths - bigrams.distinct().lengths,
    ]
    log_sizes = np.log([n_words, mean_length, np.sqrt(variance) + 1])
    ratios = np.array([*char_ratios, *(count / n_words for count in word_counts)])
    return np.concatenate([log_sizes, np.arcsin(np.sqrt(ratios))]).T


@dataclass(frozen=True)
class _Gaussian:
    """A class-conditional Gaussian. Stores the inverse Cholesky factor so scoring is a matrix product."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "_Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,nj->ni", self.inverse_factor, features - self.mean)
        return self.log_weight - 0.5 * (whitened**2).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Classifies documents as good (label 1) or poor (label 0) using only their text."""

    poor: _Gaussian
    good: _Gaussian

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        pooling: float = 0.5,
        ridge: float = 0.2,
    ) -> "QualityModel":
        """Fit the model on every document that has a `label` of 0 or 1 in `labels`.

        `pooling` and `ridge` are the shrinkage weights (0 to 1) of the overall covariance and the
        diagonal. Null ids, null labels and conflicting labels are ignored; documents are not
        deduplicated. If either class is missing, every text's score is the smoothed fraction of
        good labels, or 0.5 if there are no labels.
        """
        texts = filter_valid_doc_ids(documents).select(
            "doc_id", sanitize_utf8().alias("text")
        )
        features = texts.mapInArrow(_extract_features, "doc_id long, statistics binary")
        # Shuffling these narrow rows separates the two Arrow stages, so a task needs one Python worker.
        labelled = features.join(clean_labels(labels).hint("merge"), "doc_id")
        partial_moments = labelled.mapInArrow(
            _compute_partial_moments, "entry long, value double"
        )
        moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
        for flat_index, value in (
            partial_moments.groupBy("entry").sum("value").collect()
        ):
            moments.flat[flat_index] = value
        return cls.from_moments(moments, pooling, ridge)

    @classmethod
    def from_moments(
        cls, moments: np.ndarray, pooling: float, ridge: float
    ) -> "QualityModel":
        """Build a model from each class's summed outer products of `[1, features]`."""
        counts = moments[:, 0, 0]
        identity = np.eye(len(FEATURE_NAMES))
        priors = (counts + 1) / (counts.sum() + 2)
        if not counts.all():
            zeros = np.zeros_like(identity)
            return cls(
                *(_Gaussian(zeros[0], zeros, log_prior) for log_prior in np.log(priors))
            )
        _, overall_covariance = _mean_and_covariance(moments.sum(axis=0))
        gaussians = []
        for class_moments, prior in zip(moments, priors):
            mean, covariance = _mean_and_covariance(class_moments)
            pooled = (1 - pooling) * covariance + pooling * overall_covariance
            regularised = (1 - ridge) * pooled + (
                ridge * pooled + _VARIANCE_FLOOR
            ) * identity
            gaussians.append(_Gaussian.of(mean, regularised, prior))
        return cls(*gaussians)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability (0 to 1) that a whole text is good. Null is scored as empty text."""

        def compute_posterior(texts: pa.Array) -> pa.Array:
            features = statistics(texts)
            return pa.array(
                sigmoid(
                    self.good.log_density(features) - self.poor.log_density(features)
                )
            )

        return apply_text_udf(compute_posterior, "double", text)

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `threshold`, preserving all columns."""
        return documents.where(self.score() >= lit(threshold))


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_chunk_slices(batch["text"]):
            packed_features = Ragged.of_matrix(
                statistics(batch["text"][rows])
            ).to_binary()
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][rows], "statistics": packed_features}
            )


def _compute_partial_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = Ragged.of_bytes(batch["statistics"], np.float64).values.reshape(
            len(batch), -1
        )
        features, labels = np.insert(features, 0, 1, axis=1), batch["label"].to_numpy()
        moments = np.ravel(
            [x.T @ x for x in (features[labels == 0], features[labels == 1])]
        )
        yield pa.record_batch({"entry": np.arange(len(moments)), "value": moments})


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
