"""Logistic regression on a sparse sample that fits in memory."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 30
_GRADIENT_STEPS = 40
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseMatrix:
    """Sparse matrix in coordinate (COO) format, with `values` at (`rows`, `columns`)."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def beside(self, dense: np.ndarray) -> SparseMatrix:
        """Return a new matrix with the columns of `dense` appended on the right."""
        rows, columns = np.indices(dense.shape).reshape(2, -1)
        return SparseMatrix(
            np.concatenate((self.rows, rows)),
            np.concatenate((self.columns, columns + self.shape[1])),
            np.concatenate((self.values, dense.ravel())),
            (self.shape[0], self.shape[1] + dense.shape[1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    train_mask: np.ndarray,
    penalty: np.ndarray,
) -> np.ndarray:
    """Fit weights that minimise log loss on the `train_mask` rows, with a per-weight L2 `penalty`.

    Uses Newton's method with a conjugate gradient solver and a backtracking line search.
    """
    signs = np.where(labels == 1, 1.0, -1.0)

    def compute_loss(weights: np.ndarray) -> float:
        losses = np.logaddexp(0, -signs * features.times(weights))
        return losses[train_mask].sum() + penalty @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(train_mask * (probs - (labels == 1)))
            + penalty * weights
        )
        curvature = train_mask * probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v, c=curvature: features.transposed_times(c * features.times(v))
            + penalty * v,
            -gradient,
        )
        if -gradient @ step < _TOLERANCE:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss:
            step /= 2
        weights += step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve `matvec(x) = rhs`, where `matvec` is a positive definite operator."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(_GRADIENT_STEPS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= _TOLERANCE * (rhs @ rhs):
            break
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + direction * (residual @ residual) / residual_norm_sq
    return solution
