"""Logistic regression with sparse, non-negative weights, fitted on a bounded sparse sample."""

from typing import NamedTuple

import numpy as np

LASSO, RIDGE = 0.1, 0.01
MAX_SWEEPS = 200
NEW_PER_SWEEP = 8
MAX_STEP = 2.0
TOLERANCE = 1e-3


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def by_column(self, n_columns: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.argsort(self.columns, kind="stable")
        splits = np.searchsorted(self.columns[order], np.arange(1, n_columns))
        return list(
            zip(
                np.split(self.rows[order], splits), np.split(self.values[order], splits)
            )
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    examples: SparseMatrix, labels: np.ndarray, n_columns: int, penalty: SparseMatrix
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise log loss + elastic net + `w' penalty w / 2`.

    Uses coordinate descent with Newton steps. Each sweep updates the active (non-zero) weights and
    the few inactive ones that would reduce the loss most. The bias update adds pseudo-counts of one
    negative and 0.01 positive examples, which keeps the bias finite when a class is missing.
    """
    columns = examples.by_column(n_columns)
    penalty_columns = penalty.by_column(n_columns)
    weights = np.zeros(n_columns)
    bias = 0.0
    logits = np.zeros(examples.n_rows)
    for _ in range(MAX_SWEEPS):
        probs = sigmoid(np.append(logits, bias))
        step = _newton_step(probs.sum() - labels.sum() - 0.01, probs @ (1 - probs))
        bias, max_change = bias + step, abs(step)
        logits += step

        residuals = (sigmoid(logits) - labels)[examples.rows]
        gradients = np.bincount(
            examples.columns, examples.values * residuals, n_columns
        )
        gains = np.where(weights > 0, 0, -gradients - penalty.dot(weights) - LASSO)
        candidates = np.argsort(-gains, kind="stable")[:NEW_PER_SWEEP]
        for column in (*candidates[gains[candidates] > 0], *np.flatnonzero(weights)):
            (rows, values), (penalty_rows, coeffs) = (
                columns[column],
                penalty_columns[column],
            )
            probs = sigmoid(logits[rows])
            gradient = values @ (probs - labels[rows]) + coeffs @ weights[penalty_rows]
            hessian = (
                values**2 @ (probs * (1 - probs)) + coeffs[penalty_rows == column].sum()
            )
            step = _newton_step(
                gradient + LASSO + RIDGE * weights[column], hessian + RIDGE
            )
            step = max(step, -weights[column])
            weights[column] += step
            logits[rows] += step * values
            max_change = max(max_change, abs(step))
        if max_change < TOLERANCE:
            break
    return weights, bias


def _newton_step(gradient: float, hessian: float) -> float:
    return float(min(max(-gradient / (hessian + 1e-12), -MAX_STEP), MAX_STEP))
