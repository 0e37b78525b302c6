"""Logistic regression on a bounded sample of sparse rows."""

from typing import NamedTuple

import numpy as np


class Design(NamedTuple):
    """A sparse design matrix in COO format, with ``width`` columns and no duplicate entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> "Design":
        """Convert a dense matrix to COO format."""
        rows, columns = np.nonzero(matrix)
        return cls(rows, columns, matrix[rows, columns], matrix.shape[1])


class LinearModel(NamedTuple):
    """A model that predicts log-odds as a bias plus a weighted sum of features."""

    bias: float
    weights: np.ndarray

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a dense feature matrix."""
        return self.bias + matrix @ self.weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_logistic(
    design: Design,
    labels: np.ndarray,
    *,
    ridge: float = 1.0,
    sparsity: float | None = None,
    prior: LinearModel | None = None,
    row_weights: np.ndarray | None = None,
    sweeps: int = 60,
) -> LinearModel:
    """Minimise the log loss by coordinate descent with Newton steps.

    ``ridge`` is an L2 penalty that shrinks the weights towards ``prior``, or towards 0 by default.
    ``sparsity`` adds an L1 penalty and constrains the weights to be non-negative. Returns the prior
    if there are no rows.
    """
    num_rows = len(labels)
    row_weights = np.ones(num_rows) if row_weights is None else row_weights
    prior_mean = (
        np.append(prior.weights, prior.bias) if prior else np.zeros(design.width + 1)
    )
    order = np.argsort(design.columns, kind="stable")
    active_columns, column_starts = np.unique(design.columns[order], return_index=True)
    column_entries = zip(active_columns, np.split(order, column_starts[1:]))
    terms = [(design.width, np.arange(num_rows), np.ones(num_rows))]
    terms += [
        (column, design.rows[idx], design.values[idx]) for column, idx in column_entries
    ]

    coefficients = prior_mean.astype(float)
    margins = np.zeros(num_rows)
    for column, rows, values in terms:
        margins[rows] += coefficients[column] * values
    for _ in range(sweeps):
        max_step = 0.0
        for column, rows, values in terms:
            is_bias = column == design.width
            use_l1 = sparsity is not None and not is_bias
            l2_penalty = min(ridge, 0.01) if is_bias else ridge
            probs = sigmoid(margins[rows])
            weighted = values * row_weights[rows]
            gradient = (weighted * (probs - labels[rows])).sum() + (
                sparsity if use_l1 else 0
            )
            gradient += l2_penalty * (coefficients[column] - prior_mean[column])
            hessian = (weighted * values * probs * (1 - probs)).sum() + l2_penalty
            step = min(max(-gradient / hessian, -1.0), 1.0)
            step = max(step, -coefficients[column]) if use_l1 else step
            coefficients[column] += step
            margins[rows] += step * values
            max_step = max(max_step, abs(step))
        if max_step < 1e-2:
            break
    return LinearModel(float(coefficients[-1]), coefficients[:-1])
