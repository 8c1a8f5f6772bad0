"""Optimisation routines for fitting small convex models to samples of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 * (1 + np.tanh(log_odds / 2))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights, regularised towards `prior` by a unit L2 penalty."""

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ weights
        deviation = weights - prior
        loss = (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + deviation @ deviation / 2
        return loss, (sigmoid(log_odds) - labels) @ features + deviation

    return minimise(loss_and_gradient, prior)


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 100,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise `objective` from the initial `params` using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_iterations):
        direction = _lbfgs_direction(gradient, history)
        step_size = 1.0
        slope = gradient @ direction
        if -slope <= tolerance * max(1.0, loss):
            break
        while (trial := objective(params + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * slope:
            step_size /= 2
        if (trial[1] - gradient) @ direction <= 0:
            break
        history.append((step_size * direction, trial[1] - gradient))
        params, (loss, gradient) = params + step_size * direction, trial
    return params


def _lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
