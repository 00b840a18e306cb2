"""A linear-chain conditional random field (CRF) with binary labels: bad (0) and good (1).

Sequences are concatenated into one array, and the ``is_start`` mask marks where each one begins.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np

# Log-odds beyond this magnitude don't affect the probabilities but could cause underflow.
_MAX_LOG_ODDS = 60.0


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters. ``weights`` map a position's features to the log-odds of the good label;
    ``transitions[a, b]`` is the log-potential of label ``b`` following label ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(
        self, feature_batches: Iterable[np.ndarray], is_start: np.ndarray
    ) -> np.ndarray:
        """Return P(good) at each position, given consecutive batches of features."""
        logits = np.concatenate([batch @ self.weights for batch in feature_batches])
        return forward_backward(logits, self.transitions, is_start)[0]


def fit_crf(
    features: np.ndarray, labels: np.ndarray, is_start: np.ndarray, penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional log-likelihood with an L2 ``penalty``."""
    same_sequence = ~is_start[1:]
    transition_counts = np.bincount(
        2 * labels[:-1][same_sequence] + labels[1:][same_sequence], minlength=4
    )
    observed = np.concatenate([labels @ features, transition_counts])

    # Optimise in a basis that decorrelates the features, which converges much faster.
    curvature = np.diag(np.full(len(observed), float(len(labels))))
    curvature[:-4, :-4] = features.T @ features
    basis = np.linalg.inv(
        np.linalg.cholesky(curvature / 100 + penalty * np.eye(len(observed)))
    ).T

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        theta = basis @ params
        logits = features @ theta[:-4]
        transitions = theta[-4:].reshape(2, 2)
        marginals, expected_transitions, log_partition = forward_backward(
            logits, transitions, is_start
        )
        expected = np.concatenate([marginals @ features, expected_transitions.ravel()])
        loss = log_partition - observed @ theta + penalty * theta @ theta / 2
        return loss, (expected - observed + penalty * theta) @ basis

    theta = (
        basis @ _minimise_lbfgs(objective, np.zeros(len(observed)))
        if len(labels)
        else np.zeros(len(observed))
    )
    return LinearChainCRF(theta[:-4], theta[-4:].reshape(2, 2))


def forward_backward(
    logits: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return P(good) at each position, the expected transition counts, and the sum of the
    sequences' log partition functions."""
    clipped = np.clip(logits, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    emissions = np.exp(np.minimum([-clipped, clipped], 0))
    potentials = np.where(is_start, 1.0, np.exp(transitions)[:, :, None]) * emissions
    max_length = np.diff(np.flatnonzero(is_start), append=len(is_start)).max()

    uniform = np.full((2, 1), 0.5)
    forward = _running_products(potentials, max_length).sum(axis=0)
    backward = _running_products(
        potentials.transpose(1, 0, 2)[:, :, ::-1], max_length
    ).sum(axis=0)[:, ::-1]
    forward_pairs = np.hstack([uniform, forward[:, :-1]])[:, None] * potentials
    pair_marginals = forward_pairs * np.hstack([backward[:, 1:], uniform])
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    log_partition = (
        np.log(forward_pairs.sum(axis=(0, 1))).sum() + np.maximum(logits, 0).sum()
    )
    return pair_marginals[:, 1].sum(axis=0), pair_marginals @ ~is_start, log_partition


def _running_products(potentials: np.ndarray, max_length: int) -> np.ndarray:
    """Return the normalised product of the ``max_length`` 2 x 2 matrices ending at each position.

    The prefix scan doubles its span on each pass, so it needs only logarithmically many passes.
    A sequence's first matrix has identical rows, so earlier matrices only scale the product.
    """
    products = potentials / potentials.sum(axis=(0, 1))
    span = 1
    while span < max_length:
        left = products[:, :, :-span]
        right = products[:, :, span:]
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        products[:, :, span:] = combined / combined.sum(axis=(0, 1))
        span *= 2
    return products


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iterations: int = 100,
) -> np.ndarray:
    """Run L-BFGS with backtracking on a convex ``objective`` that returns loss and gradient."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction = direction - alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
            )

        for _ in range(30):
            next_loss, next_gradient = objective(params + direction)
            if next_loss <= loss + 1e-4 * gradient @ direction:
                break
            direction = direction / 2
        if loss - next_loss <= 1e-5 * max(abs(loss), 1):
            break
        history.append((direction, next_gradient - gradient))
        params = params + direction
        loss = next_loss
        gradient = next_gradient
    return params
