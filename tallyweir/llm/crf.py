"""A linear-chain conditional random field (CRF) with binary tags.

Based on Lafferty, McCallum and Pereira, 2001. A tag sequence's score is the sum of the emission
scores of its tokens tagged 1, plus a coupling term for each adjacent pair of them. With two tags,
and sequences padded with tag 0 at both ends, any transition matrix reduces to that coupling term
and an emission bias.
"""

from dataclasses import dataclass

import numpy as np

from tallyweir.llm.arrays import Ragged
from tallyweir.llm.optimise import minimise

_MAX_ABS_SCORE = 40.0


class ForwardBackward:
    """Batched forward-backward algorithm, with messages stored as odds of tag 1 to tag 0."""

    def __init__(self, emissions: Ragged, coupling: float):
        self._odds = _clipped_exp(emissions.values)
        self._links = np.where(emissions.firsts, 1.0, _clipped_exp(coupling))
        self._forward = _forward_pass(self._odds, self._links)
        self._backward = _forward_pass(
            self._odds[::-1], np.roll(self._links, -1)[::-1]
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return the probability that each token has tag 1."""
        message_product = self._forward * self._backward
        return message_product / (message_product + self._odds)

    def pair_marginals(self) -> np.ndarray:
        """Return the probability that each token and its predecessor both have tag 1."""
        prev_forward = np.roll(self._forward, 1)
        joint_odds = prev_forward * self._links * self._backward
        return joint_odds / (1 + prev_forward + self._backward + joint_odds)

    def log_partition_terms(self) -> np.ndarray:
        """Return per-token terms that sum to each sequence's log partition function."""
        return np.log1p(self._forward)


@dataclass(frozen=True)
class Crf:
    """A fitted CRF, with a weight for each 64-bit feature key observed with tag 1."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: Ragged,
        sequence_weights: np.ndarray,
        l2_penalty: float,
    ) -> "Crf":
        """Fit the model by maximum likelihood with L2 regularisation.

        `features` has one row of keys per token, and `sequence_weights` one weight per sequence.
        """
        keys = np.unique(features[tags.values])
        feature_ids = lookup_sorted(keys, features.ravel())
        active_indices = np.flatnonzero(feature_ids < len(keys))
        token_indices, feature_ids = (
            active_indices // features.shape[1],
            feature_ids[active_indices],
        )
        token_weights = np.repeat(sequence_weights, tags.lengths)
        pair_weights = token_weights * ~tags.firsts
        positive_pairs = tags.values & np.roll(tags.values, 1)
        # Regularise the bias towards the observed log odds, smoothed so tag 1 is rare without data.
        prior = np.zeros(len(keys) + 2)
        prior[-2] = np.log(
            (token_weights[tags.values].sum() + 1) / (token_weights.sum() + 1000)
        )

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = params[-2] + np.bincount(
                token_indices, params[feature_ids], len(token_weights)
            )
            posterior = ForwardBackward(tags.with_values(emissions), params[-1])
            deviation = params - prior
            clipped_emissions = np.minimum(emissions, _MAX_ABS_SCORE)
            loss = (
                token_weights
                * (posterior.log_partition_terms() - clipped_emissions * tags.values)
            ).sum()
            loss -= min(params[-1], _MAX_ABS_SCORE) * pair_weights[positive_pairs].sum()
            residuals = token_weights * (posterior.marginals() - tags.values)
            pair_residuals = pair_weights * (
                posterior.pair_marginals() - positive_pairs
            )
            feature_gradient = np.bincount(
                feature_ids, residuals[token_indices], len(keys)
            )
            gradient = np.append(
                feature_gradient, [residuals.sum(), pair_residuals.sum()]
            )
            return (
                loss + l2_penalty / 2 * (deviation**2).sum(),
                gradient + l2_penalty * deviation,
            )

        fitted_params = minimise(loss_and_gradient, prior)
        return cls(
            keys, fitted_params[:-2], float(fitted_params[-2]), float(fitted_params[-1])
        )

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of tag 1 for each row of feature keys."""
        return self.bias + np.append(self.weights, 0)[
            lookup_sorted(self.keys, features)
        ].sum(axis=1)


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted `keys`, or `len(keys)` if it is missing."""
    indices = np.searchsorted(keys, queries)
    if len(keys):
        indices[keys.take(indices, mode="clip") != queries] = len(keys)
    return indices


def _clipped_exp(scores: np.ndarray | float) -> np.ndarray:
    return np.exp(np.clip(scores, -_MAX_ABS_SCORE, _MAX_ABS_SCORE))


def _forward_pass(
    emission_odds: np.ndarray, transition_factors: np.ndarray
) -> np.ndarray:
    """Return each token's odds of tag 1, conditioned on that token and all preceding ones."""
    return _solve_recurrence(
        emission_odds * transition_factors, emission_odds, np.ones(len(emission_odds))
    )


def _solve_recurrence(p: np.ndarray, q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Return all iterates of `x = (p * x + q) / (r * x + 1)`, starting from `x = 0`.

    Two steps compose into one of the same form, so a prefix scan can halve the problem recursively
    instead of looping over tokens.
    """
    if len(p) <= 1:
        return q
    p0, q0, r0 = p[:-1:2], q[:-1:2], r[:-1:2]
    p1, q1, r1 = p[1::2], q[1::2], r[1::2]
    scale = 1 / (r1 * q0 + 1)
    composed = (
        (p1 * p0 + q1 * r0) * scale,
        (p1 * q0 + q1) * scale,
        (r1 * p0 + r0) * scale,
    )
    values = np.zeros(len(p) + 1)
    values[2::2] = _solve_recurrence(*composed)
    previous = values[:-1:2]
    values[1::2] = (p[::2] * previous + q[::2]) / (r[::2] * previous + 1)
    return values[1:]
