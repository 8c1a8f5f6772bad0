"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The tagger is trained on texts annotated with toxic spans. If only document-level labels exist,
`infer_spans_from_document_labels` derives spans from the words that distinguish toxic documents.
Offsets are zero-based code point positions, and `end` is exclusive.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    length,
    lit,
    log,
    size,
    xxhash64,
)

from tallyweir.llm import characters
from tallyweir.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    mark_group_starts,
    get_group_extents,
    hash_spans,
    mix64,
    iter_chunk_slices,
    expand_ranges,
)
from tallyweir.llm.characters import CodePoints
from tallyweir.llm.corpus import (
    filter_valid_doc_ids,
    clean_labels,
    apply_text_udf,
    sanitize_utf8,
)
from tallyweir.llm.crf import ForwardBackward, Crf, lookup_sorted
from tallyweir.llm.optimise import fit_logistic, sigmoid
from tallyweir.scaling.frames import first_row_per_group
from tallyweir.scaling.workspace import materialise_as_table

_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# A token's features are the full word plus prefixes of these lengths, which capture inflections.
_STEM_LENGTHS = (3, 4, 5, 7)
_N_FEATURES = 1 + len(_STEM_LENGTHS)
_N_AGGREGATES = 4
_SNIPPET_CHARACTERS = 256


class _TokenBatch:
    """The alphanumeric tokens in a batch of texts, with features computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        code_points = CodePoints(texts)
        words = code_points.words(characters.DIGIT)
        self.hashes = words.hashes
        self._text_offsets = code_points.classes.offsets
        self._starts = words.starts
        self._ends = words.starts + words.lengths
        encoded = pa.array(words.hashes.values).dictionary_encode()
        self.word = encoded.indices.to_numpy().astype(np.intp)
        representative_idx = np.empty(len(encoded.dictionary), np.intp)
        representative_idx[self.word] = np.arange(len(self.word))
        starts = words.starts[representative_idx]
        lengths = words.lengths[representative_idx]
        stems = [
            hash_spans(code_points.lowered, starts, np.minimum(lengths, n))
            + 2 * n
            + (lengths > n)
            for n in _STEM_LENGTHS
        ]
        self.word_features = np.column_stack([encoded.dictionary.to_numpy(), *stems])

    def starts_in_text(self) -> np.ndarray:
        return self._starts - np.repeat(self._text_offsets[:-1], self.hashes.lengths)

    def marginals(self, crf: Crf) -> Ragged:
        """Return each token's marginal probability of being toxic, grouped by text."""
        emissions = self.hashes.with_values(
            crf.emissions(self.word_features)[self.word]
        )
        return emissions.with_values(
            ForwardBackward(emissions, crf.coupling).marginals()
        )

    def spans(self, tags: np.ndarray) -> pa.Array:
        """Merge consecutive tagged tokens into character spans, grouped by text."""
        run_starts, run_lengths = self.hashes.with_values(tags).runs()
        bounds = np.array(
            [
                self._starts[run_starts.values],
                self._ends[run_starts.values + run_lengths - 1],
            ]
        )
        bounds -= self._text_offsets[run_starts.rows]
        return run_starts.to_lists(
            pa.StructArray.from_arrays(list(bounds), ["start", "end"])
        )

    def tags(self, spans: pa.Array) -> np.ndarray:
        """Return a boolean mask of the tokens that overlap a span in their text."""
        row_indices = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
        text_starts = self._text_offsets[row_indices]
        text_ends = self._text_offsets[row_indices + 1]
        bounds = np.array([bound.to_numpy() for bound in spans.flatten().flatten()])
        starts, ends = np.clip(text_starts + bounds, text_starts, text_ends)
        first_tokens = np.searchsorted(self._ends, starts, "right")
        tags = np.zeros(len(self.word), bool)
        tags[
            expand_ranges(
                first_tokens, np.searchsorted(self._starts, ends) - first_tokens
            )
        ] = True
        return tags


@dataclass(frozen=True)
class ToxicityTagger:
    """A CRF token tagger, plus calibration weights that map its marginals to a document score."""

    crf: Crf
    aggregate_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        label: str | None = None,
        snippets_per_kind: int = 8000,
        max_documents: int = 100_000,
        penalty: float = 0.1,
    ) -> "ToxicityTagger":
        """Train on rows of `doc_id`, `text` and toxic `spans`; tokens outside spans are non-toxic.

        Texts are split into 256-character snippets. The CRF is fitted on a stratified sample of
        about `snippets_per_kind` toxic snippets and as many non-toxic ones, capped at twice that
        total and weighted by inverse sampling rate. Scores are calibrated on at most `max_documents`
        full texts. The target is the `label` column if given, otherwise whether a text has a span.

        Null texts and spans are treated as empty. Rows without an id and extra columns are ignored.
        If the training data has no toxic spans, the tagger predicts none.
        """
        spans = F.filter(
            coalesce("spans", array()).cast(_SPANS_SCHEMA), lambda s: s.start < s.end
        )
        is_toxic = col(label).eqNullSafe(1) if label else size(spans) > 0
        training_df = filter_valid_doc_ids(annotated_df).select(
            "doc_id", sanitize_utf8(), spans, is_toxic
        )
        training_df = training_df.toDF("doc_id", "text", "spans", "is_toxic")
        crf = _fit_crf(training_df, snippets_per_kind, penalty)
        return cls(crf, _fit_calibration(training_df, crf, max_documents))

    def tag(self, text: Column | str = "text", span_threshold: float = 0.3) -> Column:
        """Return a struct column with the document `score` (0 to 1) and its toxic `spans`.

        Spans are runs of tokens with a marginal of at least `span_threshold`. Null texts and texts
        without words score 0. Rows are scored independently, with no shuffle.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            tokens = _TokenBatch(texts)
            marginals = tokens.marginals(self.crf)
            score = sigmoid(
                (_aggregate_marginals(marginals) * self.aggregate_weights).sum(axis=1)
            )
            score[marginals.lengths == 0] = 0
            spans = tokens.spans(marginals.values >= span_threshold)
            return pa.StructArray.from_arrays([score, spans], ["score", "spans"])

        return apply_text_udf(
            score_batch, f"struct<score: double, spans: {_SPANS_SCHEMA}>", text
        )


def infer_spans_from_document_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 100_000,
    min_precision: float = 0.7,
) -> DataFrame:
    """Infer likely toxic spans from a document-level `label` of 0 or 1.

    A *cue* is a word or stem with at least `min_precision` of its occurrences in toxic documents,
    where the association is significant after correcting for multiple testing. Tokens that match a
    cue are tagged in toxic documents. Exact duplicates and most near-duplicates are removed first,
    so that their rare words are not mistaken for cues.

    Returns `doc_id`, `text`, `label` and `spans` for a hash sample of at most `max_documents`
    labelled rows. Null ids, null labels and conflicting labels are ignored.
    """
    sampled_labels = (
        clean_labels(labels).orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    docs_df = filter_valid_doc_ids(documents).select(
        "doc_id", sanitize_utf8().alias("text")
    )
    docs_df = docs_df.join(broadcast(sampled_labels), "doc_id")
    docs_df = docs_df.withColumn(
        "family", apply_text_udf(_compute_minhash, "long", "text")
    )
    docs_df = materialise_as_table(
        first_row_per_group(docs_df, ["family", "label"], ["doc_id"]).drop("family")
    )
    cues = _select_cue_features(docs_df, min_precision)

    def find_cue_spans(texts: pa.Array) -> pa.Array:
        tokens = _TokenBatch(texts)
        return tokens.spans(
            (lookup_sorted(cues, tokens.word_features) < len(cues)).any(axis=1)[
                tokens.word
            ]
        )

    return docs_df.withColumn(
        "spans",
        apply_text_udf(find_cue_spans, _SPANS_SCHEMA, expr("if(label = 1, text, '')")),
    )


def _fit_crf(df: DataFrame, snippets_per_kind: int, penalty: float) -> Crf:
    def add_span_snippet_count(acc: Column, span: Column) -> Column:
        return acc + 1 + (span.end - span.start) / _SNIPPET_CHARACTERS

    snippet_counts = df.agg(
        F.sum(ceil(length("text") / _SNIPPET_CHARACTERS)),
        F.sum(aggregate("spans", lit(0.0), add_span_snippet_count)),
    ).first()
    rates = np.array(
        [min(1.0, snippets_per_kind / (count or 1)) for count in snippet_counts]
    )
    sample_partition = partial(_sample_snippets, rates=rates)
    snippets = df.mapInArrow(sample_partition, "key long, features binary, tags binary")
    sample = snippets.orderBy("key").limit(4 * snippets_per_kind).toArrow()
    tags = Ragged.of_bytes(sample["tags"], np.bool_)
    features = Ragged.of_bytes(sample["features"], np.uint64).values.reshape(
        -1, _N_FEATURES
    )
    return Crf.fit(
        features, tags, 1 / rates[tags.reduce(np.logical_or).astype(int)], penalty
    )


def _sample_snippets(
    batches: Iterator[pa.RecordBatch], rates: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Sample non-toxic snippets at `rates[0]` and snippets with a toxic token at `rates[1]`."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    ):
        tokens = _TokenBatch(chunk["text"])
        tags = tokens.tags(chunk["spans"])
        row_indices = tokens.hashes.rows
        snippet_ids = tokens.starts_in_text() // _SNIPPET_CHARACTERS
        starts, sizes = get_group_extents(mark_group_starts(row_indices, snippet_ids))
        is_toxic = Ragged.of_lengths(tags, sizes).reduce(np.logical_or)
        keys = mix64(
            mix64(chunk["doc_id"].to_numpy()[row_indices[starts]])
            + snippet_ids[starts].astype(np.uint64)
        )
        is_sampled = keys / 2.0**64 <= rates[is_toxic.astype(int)]
        token_indices = expand_ranges(starts[is_sampled], sizes[is_sampled])
        sizes = sizes[is_sampled]
        features = tokens.word_features[tokens.word[token_indices]].ravel()
        yield pa.record_batch(
            {
                "key": mix64(keys[is_sampled]).view(np.int64),
                "features": Ragged.of_lengths(
                    features, sizes * _N_FEATURES
                ).to_binary(),
                "tags": Ragged.of_lengths(tags[token_indices], sizes).to_binary(),
            }
        )


def _aggregate_marginals(marginals: Ragged) -> np.ndarray:
    """Return calibration features per text: intercept, max marginal, and log toxic mass and density.

    The mass is a sum of squared marginals, so low probabilities in a long non-toxic text do not
    accumulate.
    """
    mass = marginals.with_values(marginals.values**2).reduce(np.add)
    mass_per_thousand = 1000 * mass / np.maximum(marginals.lengths, 1)
    columns = [
        np.ones(len(mass)),
        marginals.reduce(np.maximum),
        *np.log1p([mass, mass_per_thousand]),
    ]
    return np.column_stack(columns)


def _fit_calibration(df: DataFrame, crf: Crf, max_documents: int) -> np.ndarray:
    def compute_aggregates(texts: pa.Array) -> pa.Array:
        return Ragged.of_matrix(
            _aggregate_marginals(_TokenBatch(texts).marginals(crf))
        ).to_binary()

    aggregates = apply_text_udf(compute_aggregates, "binary", "text").alias(
        "aggregates"
    )
    features_df = df.select(xxhash64("doc_id").alias("key"), "is_toxic", aggregates)
    sample = features_df.orderBy("key", "aggregates").limit(max_documents).toArrow()
    features = Ragged.of_bytes(sample["aggregates"], np.float64).values.reshape(
        -1, _N_AGGREGATES
    )
    # Under the prior, the score depends only on the highest token marginal.
    return fit_logistic(
        features, sample["is_toxic"].to_numpy(), prior=np.array([-3.0, 6, 0, 0])
    )


def _select_cue_features(df: DataFrame, min_precision: float) -> np.ndarray:
    """Return the sorted features that pass a likelihood-ratio test with a Bonferroni correction."""
    schema = "feature long, uses double, toxic_uses double"
    partial_counts = df.select("text", "label").mapInArrow(
        _count_feature_occurrences, schema
    )
    sum_exprs = expr("sum(uses) AS uses"), expr("sum(toxic_uses) AS toxic_uses")
    counts = materialise_as_table(
        partial_counts.groupBy("feature").agg(*sum_exprs).where("uses > 1")
    )
    num_tests, total, toxic_total = counts.agg(F.count("*"), *sum_exprs).first()
    if not toxic_total or toxic_total >= total:
        return np.empty(0, np.uint64)
    toxic_rate = col("toxic_uses") / col("uses")
    base_rate = toxic_total / total
    kl_divergence = toxic_rate * log(toxic_rate / base_rate)
    kl_divergence += coalesce(
        (1 - toxic_rate) * log((1 - toxic_rate) / (1 - base_rate)), lit(0.0)
    )
    is_significant = col("uses") * kl_divergence >= math.log(num_tests + 1)
    cues = counts.where(
        is_significant & (toxic_rate >= max(min_precision, base_rate))
    ).toArrow()
    return np.sort(cues["feature"].to_numpy().view(np.uint64))


def _count_feature_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial occurrence counts per feature.

    Each text contributes the square root of its number of distinct words with that feature.
    """
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    ):
        tokens = _TokenBatch(chunk["text"])
        words = tokens.hashes.with_values(tokens.word).distinct()
        features = tokens.word_features[words.values].view(np.int64).ravel()
        text_features, counts = Ragged(features, words.offsets * _N_FEATURES).tally()
        unique_features, inverse = np.unique(text_features.values, return_inverse=True)
        occurrences, is_toxic = (
            np.sqrt(counts),
            chunk["label"].to_numpy()[text_features.rows],
        )
        sums = [
            np.bincount(inverse, weights).astype(float)
            for weights in (occurrences, occurrences * is_toxic)
        ]
        yield pa.record_batch(
            [unique_features, *sums], ["feature", "uses", "toxic_uses"]
        )


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Compute one MinHash per text over four-word shingles; near-duplicates usually share it."""
    word_hashes = CodePoints(texts).words(characters.DIGIT).hashes
    shingles = word_hashes.values
    has_previous = ~word_hashes.firsts
    for _ in range(3):
        shingles = (
            word_hashes.values + GOLDEN_RATIO_64 * np.roll(shingles, 1) * has_previous
        )
    return pa.array(
        word_hashes.with_values(mix64(shingles)).reduce(np.minimum).view(np.int64)
    )
