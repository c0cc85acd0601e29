"""L2-regularised logistic regression on an in-memory sparse matrix."""

from typing import NamedTuple

import numpy as np

_MAX_NEWTON_STEPS = 50
_MAX_INNER_STEPS = 30
_TOLERANCE = 1e-5


class SparseMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseMatrix":
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def beside(self, dense: np.ndarray) -> "SparseMatrix":
        """Return this matrix horizontally stacked with ``dense`` on the right."""
        rows, columns = np.nonzero(dense)
        new_entries = rows, columns + self.shape[1], dense[rows, columns]
        shape = self.shape[0], self.shape[1] + dense.shape[1]
        return SparseMatrix(*map(np.concatenate, zip(self, new_entries)), shape)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the weighted log loss plus ``penalties * weights ** 2 / 2`` by Newton's method."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = features.times(weights)
        log_loss = np.logaddexp(0, margins) - labels * margins
        return sample_weights @ log_loss + penalties @ weights**2 / 2

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(features.times(weights))
        current_loss = compute_loss(weights)
        grad = (
            features.transposed().times(sample_weights * (probs - labels))
            + penalties * weights
        )
        step = _newton_step(
            features, sample_weights * probs * (1 - probs), penalties, grad
        )
        while step @ grad > _TOLERANCE and compute_loss(weights - step) > current_loss:
            step /= 2
        if step @ grad <= _TOLERANCE:
            break
        weights -= step
    return weights


def _newton_step(
    features: SparseMatrix,
    curvature: np.ndarray,
    penalties: np.ndarray,
    grad: np.ndarray,
) -> np.ndarray:
    """Solve ``hessian @ step = grad`` using Jacobi-preconditioned conjugate gradients."""
    transposed = features.transposed()
    diagonal = (
        transposed._replace(values=features.values**2).times(curvature) + penalties
    )
    step = np.zeros_like(grad)
    residual = grad
    direction = grad / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_MAX_INNER_STEPS):
        if sq_norm <= initial_sq_norm / 1_000:
            break
        hess_prod = (
            transposed.times(curvature * features.times(direction))
            + penalties * direction
        )
        step_size = sq_norm / (direction @ hess_prod)
        step = step + step_size * direction
        residual = residual - step_size * hess_prod
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / diagonal)
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return step
